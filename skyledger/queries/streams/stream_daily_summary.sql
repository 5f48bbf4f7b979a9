SELECT city_id, date_key, count(*) AS hourly_record_count,
       avg(temperature_c) FILTER (isfinite(temperature_c)) AS avg_temp_c,
       min(temperature_c) FILTER (isfinite(temperature_c)) AS min_temp_c,
       max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temp_c,
       sum(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS total_precipitation_mm
FROM (
    SELECT * FROM ${loadable_rows}
    QUALIFY row_number() OVER (
        PARTITION BY city_id, date_key, metric_id ORDER BY fetched_at DESC, row_id DESC) = 1
)
GROUP BY city_id, date_key
