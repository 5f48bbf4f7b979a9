SELECT * FROM fact_weather_metrics JOIN dim_city USING (city_id) JOIN dim_date USING (date_key)
