WITH s AS ${parsed_staged},
counts(column_name, rule, violations) AS (
    SELECT 'metric_id', 'not_null', count(*) - count(metric_id) FROM s
    UNION ALL SELECT 'city_id', 'not_null', count(*) - count(city_id) FROM s
    UNION ALL SELECT 'date_key', 'not_null', count(*) - count(date_key) FROM s
    UNION ALL SELECT 'timestamp_utc', 'not_null', count(*) - count(timestamp_utc) FROM s
    UNION ALL SELECT 'timestamp_local', 'not_null', count(*) - count(timestamp_local) FROM s
    UNION ALL SELECT 'metric_id', 'unique', count(metric_id) - count(DISTINCT metric_id) FROM s
    UNION ALL SELECT 'date_key', 'range', count(*) FROM s
        WHERE date_key NOT BETWEEN 20200101 AND 20351231
    UNION ALL SELECT 'temperature_c', 'range', count(*) FROM s
        WHERE temperature_c NOT BETWEEN -60 AND 60
    UNION ALL SELECT 'relative_humidity', 'range', count(*) FROM s
        WHERE relative_humidity NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'precipitation_mm', 'range', count(*) FROM s
        WHERE precipitation_mm NOT BETWEEN 0 AND 500
    UNION ALL SELECT 'wind_speed_kmh', 'range', count(*) FROM s
        WHERE wind_speed_kmh NOT BETWEEN 0 AND 300
    UNION ALL SELECT 'surface_pressure_hpa', 'range', count(*) FROM s
        WHERE surface_pressure_hpa NOT BETWEEN 800 AND 1200
)
SELECT *, violations = 0 AS passed FROM counts
