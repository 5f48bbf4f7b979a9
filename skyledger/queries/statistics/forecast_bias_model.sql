WITH fetches AS ${forecast_fetches},
fit AS (
    SELECT if(count(DISTINCT lead) > 1, regr_slope(temperature_c - settled, lead), 0) AS b,
           coalesce(avg(temperature_c - settled) - b * avg(lead), 0) AS a
    FROM fetches
    WHERE lead > 0 AND settled IS NOT NULL
)
SELECT metric_id, lead AS lead_hours, temperature_c AS forecast_c,
       temperature_c - ((SELECT a FROM fit) + (SELECT b FROM fit) * lead) AS corrected_c
FROM fetches
WHERE settled IS NULL
QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY fetched_at DESC, row_id DESC) = 1
