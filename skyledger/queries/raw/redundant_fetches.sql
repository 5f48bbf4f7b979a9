WITH compared AS (
    SELECT city_id, fetched_at,
           (hourly.time, hourly.temperature_2m, hourly.relative_humidity_2m, hourly.precipitation,
            hourly.wind_speed_10m, hourly.surface_pressure) AS lists,
           lists IS NOT DISTINCT FROM
               lag(lists) OVER (PARTITION BY city_id ORDER BY fetched_at, payload_id) AS repeats
    FROM forecast_payloads
    WHERE city_id IS NOT NULL
)
SELECT city_id, count(*) AS payloads, count(*) FILTER (repeats) AS redundant,
       max(fetched_at) FILTER (NOT repeats) AS last_change_at
FROM compared
GROUP BY city_id
