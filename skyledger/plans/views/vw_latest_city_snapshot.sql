-- Each city's readings at its latest stored hour. Ties are all kept.
SELECT city_name, country, timezone, timestamp_utc, timestamp_local,
    temperature_c, relative_humidity, precipitation_mm, wind_speed_kmh
FROM (
    SELECT *, rank() OVER (PARTITION BY city_id ORDER BY timestamp_utc DESC) AS place
    FROM fact_weather_metrics
) JOIN dim_city USING (city_id)
WHERE place = 1
