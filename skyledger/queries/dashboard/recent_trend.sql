SELECT timestamp_utc, city_name, country, temperature_c, relative_humidity, wind_speed_kmh
FROM fact_weather_metrics JOIN dim_city USING (city_id)
WHERE timezone('UTC', timestamp_utc)::DATE >= DATE '2025-10-24' - 7
ORDER BY timestamp_utc DESC
