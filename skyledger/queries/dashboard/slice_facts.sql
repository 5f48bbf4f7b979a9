SELECT f.*, city_name, full_date
FROM fact_weather_metrics f JOIN dim_city USING (city_id) JOIN dim_date USING (date_key)
WHERE country IN ('Avrenland', 'Brelmark') AND full_date BETWEEN '2025-09-15' AND '2025-10-24'
