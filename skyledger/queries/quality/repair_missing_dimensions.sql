WITH completed_dates AS (
    SELECT date_key FROM dim_date
    UNION
    SELECT date_key FROM fact_weather_metrics
    WHERE date_key BETWEEN 10000000 AND 99999999
      AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
),
completed_cities AS (
    SELECT city_id FROM dim_city
    UNION
    SELECT city_id FROM city_registry SEMI JOIN fact_weather_metrics USING (city_id)
)
FROM (
    WITH dim_date AS (FROM completed_dates), dim_city AS (FROM completed_cities)
    FROM ${verify_warehouse}
)
