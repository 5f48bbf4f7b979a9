SELECT metric_id, city_id, city_name, timestamp_utc, temperature_c,
       ['🔵 Low Drop', '✅ Normal', '🔴 High Spike'][side + 2] AS flag
FROM ${reading_sides}
WHERE full_date BETWEEN '2025-07-01' AND '2025-10-24'
