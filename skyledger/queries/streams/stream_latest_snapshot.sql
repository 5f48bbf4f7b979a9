SELECT city_id, c.city_name, instant AS timestamp_utc, fetched_at,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh, surface_pressure_hpa
FROM ${parsed_staged} JOIN city_registry c USING (city_id)
WHERE instant <= fetched_at + INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY city_id ORDER BY instant DESC, fetched_at DESC, row_id DESC) = 1
