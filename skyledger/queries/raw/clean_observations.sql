WITH payloads AS (FROM forecast_payloads)
SELECT payload_id, hour_index, fetched_at, metric_id, city_id, city_name, country, timezone,
       date_key,
       strftime(utc, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc, timestamp_local,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh, surface_pressure_hpa
FROM ${cleaned_hours}
