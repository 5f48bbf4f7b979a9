SELECT city_id, year, month, count(*) AS total_records, avg(temp) AS avg_temperature,
       avg(humidity) AS avg_humidity, sum(rain) AS total_precipitation, avg(wind) AS avg_wind_speed
FROM ${star_facts}
GROUP BY ALL
