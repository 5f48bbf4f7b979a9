WITH months AS (
    SELECT city_id, year, month, month_no, sum(temp6) / (count(temp) * 1e6) AS mean
    FROM ${star_facts}
    GROUP BY ALL
)
SELECT c.city_id, c.year, c.month, c.mean AS avg_temperature, p.mean AS previous_avg,
       CASE WHEN c.mean IS NULL THEN NULL
            WHEN coalesce(p.mean, 0) = 0 THEN 0
            ELSE (c.mean - p.mean) / abs(p.mean) END AS mom_change
FROM months c
LEFT JOIN months p ON p.city_id IS NOT DISTINCT FROM c.city_id AND p.month_no = c.month_no - 1
