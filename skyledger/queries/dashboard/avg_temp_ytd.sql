WITH f AS ${star_facts}
SELECT d.city_id, d.full_date, count(temp) AS readings, avg(temp) AS avg_temp_ytd
FROM (SELECT DISTINCT city_id, full_date FROM f) d
JOIN f ON f.city_id IS NOT DISTINCT FROM d.city_id
      AND f.full_date BETWEEN date_trunc('year', d.full_date) AND d.full_date
GROUP BY ALL
