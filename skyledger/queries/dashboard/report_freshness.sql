WITH latest AS (
    SELECT false AS is_total, city_id, count(metric_id) AS total_records,
           max(timestamp_utc) AS latest_utc
    FROM dim_city LEFT JOIN fact_weather_metrics USING (city_id)
    GROUP BY city_id
    UNION ALL
    SELECT true, NULL, count(*), max(timestamp_utc) FROM fact_weather_metrics
)
SELECT *, (epoch(TIMESTAMPTZ '2025-10-25 12:00:00+00') - epoch(latest_utc)) / 3600 AS age_hours,
       total_records = 0 OR age_hours > 2 AS is_stale
FROM latest
