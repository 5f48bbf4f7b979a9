SELECT grouping(city_name) = 1 AS is_total, city_name, count(*) AS total_records,
       avg(temp) AS avg_temperature, avg(humidity) AS avg_humidity
FROM ${star_facts}
WHERE country IN ('Avrenland', 'Brelmark') AND full_date BETWEEN '2025-09-15' AND '2025-10-24'
GROUP BY ROLLUP (city_name)
