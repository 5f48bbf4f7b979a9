SELECT year, month, city_name, sum(rain6) / 1e6 AS total_precipitation,
       if(count(rain) = 0, NULL,
          dense_rank() OVER (PARTITION BY year, month ORDER BY sum(rain6) DESC NULLS LAST))
              AS rain_rank
FROM ${star_facts}
GROUP BY year, month, city_name
QUALIFY city_name IN (SELECT city_name FROM dim_city WHERE country IN ('Avrenland', 'Brelmark'))
