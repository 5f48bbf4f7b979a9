SELECT metric_id, city_id, timestamp_utc, date_key,
       md5(city_id || strftime(timezone('UTC', timestamp_utc), '_%Y-%m-%dT%H:%M:%S+00:00'))
           AS expected_metric_id,
       strftime(timezone('UTC', timestamp_utc), '%Y%m%d')::BIGINT AS expected_date_key,
       count(*) OVER (PARTITION BY city_id, timestamp_utc) AS same_hour_rows
FROM fact_weather_metrics
QUALIFY metric_id <> expected_metric_id OR date_key <> expected_date_key OR same_hour_rows > 1
