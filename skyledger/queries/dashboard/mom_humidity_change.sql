WITH months AS (
    SELECT country, year, month, month_no, sum(humidity6) / (count(humidity) * 1e6) AS mean
    FROM ${star_facts}
    GROUP BY ALL
)
SELECT c.country, c.year, c.month, c.mean AS avg_humidity, p.mean AS previous_avg,
       CASE WHEN c.mean IS NULL THEN NULL
            WHEN coalesce(p.mean, 0) = 0 THEN 0
            ELSE (c.mean - p.mean) / abs(p.mean) END AS mom_change
FROM months c
LEFT JOIN months p ON p.country IS NOT DISTINCT FROM c.country AND p.month_no = c.month_no - 1
