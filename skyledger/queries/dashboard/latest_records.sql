SELECT (row_number() OVER (ORDER BY timestamp_utc DESC, city_id, metric_id))::INT AS row_no,
       metric_id, city_id, city_name, timestamp_utc,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh, surface_pressure_hpa
FROM fact_weather_metrics JOIN dim_city USING (city_id)
QUALIFY row_no <= 10
