SELECT date_key, count(*) AS row_count, count(DISTINCT city_id) AS city_count,
       min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM fact_weather_metrics
GROUP BY date_key
