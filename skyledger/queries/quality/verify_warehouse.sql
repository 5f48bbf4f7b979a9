SELECT 'dim_date' AS tbl, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(*) > 1))
           AS duplicate_keys,
       count(*) FILTER (date_key NOT IN (SELECT date_key FROM fact_weather_metrics))
           AS unmatched_rows
FROM dim_date
UNION ALL
SELECT 'dim_city', count(*),
       (SELECT count(*) FROM (SELECT 1 FROM dim_city GROUP BY city_id HAVING count(*) > 1)),
       count(*) FILTER (city_id NOT IN (SELECT city_id FROM fact_weather_metrics))
FROM dim_city
UNION ALL
SELECT 'fact_weather_metrics', count(*),
       (SELECT count(*)
        FROM (SELECT 1 FROM fact_weather_metrics GROUP BY metric_id HAVING count(*) > 1)),
       (SELECT count(*) FROM ${orphan_facts})
FROM fact_weather_metrics
