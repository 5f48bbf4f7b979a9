WITH months AS (
    SELECT month, month_name, month_no, sum(temp6) AS total, count(temp) AS n
    FROM ${star_facts}
    GROUP BY ALL
)
SELECT c.month, c.month_name, sum(c.total) / (sum(c.n) * 1e6) AS current_avg,
       sum(p.total) / (sum(p.n) * 1e6) AS previous_avg,
       CASE WHEN current_avg IS NULL THEN NULL
            WHEN coalesce(previous_avg, 0) = 0 THEN 0
            ELSE (current_avg - previous_avg) / abs(previous_avg) END AS mom_change
FROM months c
LEFT JOIN months p ON p.month_no = c.month_no - 1
GROUP BY c.month, c.month_name
