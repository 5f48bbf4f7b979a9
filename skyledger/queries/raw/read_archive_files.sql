WITH listed AS ${readable_dump_payloads}
SELECT file_name, payload_index, hour_index, fetched_at, city_id, timezone, local_time,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh, surface_pressure_hpa
FROM ${payload_hours}
