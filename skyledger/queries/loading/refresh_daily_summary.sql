SELECT city_id, date_key, count(*) AS hourly_record_count,
       avg(temperature_c) FILTER (isfinite(temperature_c)) AS avg_temp_c,
       min(temperature_c) FILTER (isfinite(temperature_c)) AS min_temp_c,
       max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temp_c,
       sum(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS total_precipitation_mm,
       bool_or(metric_id IN (SELECT metric_id FROM ${loadable_rows})) AS refreshed
FROM ${upsert_facts}
GROUP BY city_id, date_key
