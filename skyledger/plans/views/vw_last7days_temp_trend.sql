-- The readings since seven UTC dates before today, forecasts included, newest first.
SELECT timestamp_utc, city_name, country, temperature_c, relative_humidity, wind_speed_kmh
FROM fact_weather_metrics JOIN dim_city USING (city_id)
WHERE timestamp_utc >= timestamp_seconds(
    86400 * (coalesce(unix_date(session.today), unix_seconds(now()) DIV 86400) - 7)
)
ORDER BY timestamp_utc DESC, metric_id
