SELECT ceil(lead)::BIGINT AS lead_hours, count(*) AS forecasts,
       avg(temperature_c - settled) AS bias_c,
       avg(abs(temperature_c - settled)) AS mae_c,
       sqrt(avg((temperature_c - settled) ** 2)) AS rmse_c
FROM ${forecast_fetches}
WHERE lead > 0 AND settled IS NOT NULL
GROUP BY lead_hours
