WITH f AS ${star_facts}
SELECT d.country, d.full_date, count(temp) AS readings, avg(temp) AS avg_temp_mtd
FROM (SELECT DISTINCT country, full_date FROM f) d
JOIN f ON f.country IS NOT DISTINCT FROM d.country
      AND f.full_date BETWEEN date_trunc('month', d.full_date) AND d.full_date
GROUP BY ALL
