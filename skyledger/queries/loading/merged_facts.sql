-- The stored facts after taking in the enclosing `offers`.
WITH collapsed AS ${collapsed_offers}
SELECT * FROM fact_weather_metrics ANTI JOIN collapsed USING (metric_id)
UNION ALL BY NAME
SELECT * EXCLUDE (first_turn) FROM collapsed ANTI JOIN fact_weather_metrics USING (metric_id)
UNION ALL BY NAME
SELECT f.city_id, f.date_key, f.timestamp_utc, f.timestamp_local,
       c.* EXCLUDE (city_id, date_key, timestamp_utc, timestamp_local, first_turn)
FROM collapsed c JOIN fact_weather_metrics f ON f.metric_id = c.metric_id
