SELECT country, hour(wall)::INT AS local_hour, count(*) AS total_records,
       avg(temp) AS avg_temperature, avg(humidity) AS avg_humidity, avg(wind) AS avg_wind_speed,
       avg((rain > 0)::INT) AS rain_share
FROM ${locally_timed_facts} JOIN dim_city USING (city_id)
GROUP BY ALL
