SELECT * FROM (
    SELECT metric_id, city_id, date_key,
           city_id NOT IN (SELECT city_id FROM dim_city) AS missing_city,
           date_key NOT IN (SELECT date_key FROM dim_date) AS missing_date
    FROM fact_weather_metrics
)
WHERE missing_city OR missing_date
