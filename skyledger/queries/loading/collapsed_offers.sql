-- Per key of the enclosing `offers`: the attributes of its first `turn`, the measures of its last.
SELECT metric_id, first_value(city_id) OVER key AS city_id,
       first_value(date_key) OVER key AS date_key,
       first_value(instant) OVER key AS timestamp_utc,
       first_value(timestamp_local) OVER key AS timestamp_local,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh, surface_pressure_hpa,
       first_value(turn) OVER key AS first_turn, turn AS last_turn
FROM offers
WINDOW key AS (PARTITION BY metric_id ORDER BY turn)
QUALIFY lead(metric_id) OVER key IS NULL
