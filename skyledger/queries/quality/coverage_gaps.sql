WITH neighbours AS (
    SELECT city_id,
           lag(timestamp_utc) OVER (PARTITION BY city_id ORDER BY timestamp_utc) AS last_before,
           timestamp_utc AS first_after
    FROM fact_weather_metrics
)
SELECT *, ceil((epoch_us(first_after) - epoch_us(last_before)) / 3.6e9)::BIGINT - 1 AS missing_hours
FROM neighbours
WHERE first_after > last_before + INTERVAL 1 HOUR
