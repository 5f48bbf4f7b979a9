WITH keyed AS (
    SELECT *, timezone('UTC', timestamp_utc) AS utc,
           md5(city_id || strftime(utc, '_%Y-%m-%dT%H:%M:%S+00:00')) AS right_key
    FROM fact_weather_metrics
    QUALIFY row_number() OVER (
        PARTITION BY right_key ORDER BY metric_id = right_key DESC, metric_id DESC) = 1
)
SELECT * EXCLUDE (utc, right_key)
         REPLACE (right_key AS metric_id, strftime(utc, '%Y%m%d')::BIGINT AS date_key)
FROM keyed
