SELECT city_name, sum(temp6) / (count(temp) * 1e6) AS avg_temperature,
       if(avg_temperature IS NULL, NULL,
          dense_rank() OVER (ORDER BY avg_temperature DESC NULLS LAST)) AS temp_rank
FROM ${star_facts}
WHERE full_date BETWEEN '2025-10-01' AND '2025-10-24'
GROUP BY city_name
