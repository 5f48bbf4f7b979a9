SELECT city_name, country, timezone, timestamp_utc, timestamp_local,
       temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh
FROM fact_weather_metrics JOIN dim_city USING (city_id)
QUALIFY rank() OVER (PARTITION BY city_id ORDER BY timestamp_utc DESC) = 1
