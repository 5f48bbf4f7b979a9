SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_utc, count(*) AS row_count,
       count(*) FILTER (coalesce(metric_id, '') = '') AS missing_keys,
       count(*) FILTER (c.city_id IS NULL) AS unknown_city_rows,
       count(*) FILTER (abs(temperature_c) > 60) AS bad_temperatures,
       count(*) FILTER (precipitation_mm < 0) AS negative_precipitation,
       count(*) FILTER (received_at > fetched_at + INTERVAL 2 HOUR) AS late_rows
FROM ${parsed_staged} s
LEFT JOIN city_registry c ON c.city_id = s.city_id
GROUP BY hour_utc
