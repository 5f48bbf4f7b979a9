WITH days AS (
    SELECT full_date, year, month_no, sum(temp6) / 1e6 AS total, count(temp) AS n
    FROM ${star_facts}
    GROUP BY ALL
),
months AS (
    SELECT month_no, sum(temp6) / (count(temp) * 1e6) AS mean FROM ${star_facts} GROUP BY ALL
),
flags AS (
    SELECT full_date, count(*) FILTER (flag = '🔴 High Spike') AS high_cities,
           count(*) FILTER (flag = '🔵 Low Drop') AS low_cities
    FROM ${temp_anomaly_flag}
    GROUP BY full_date
)
SELECT d.full_date, d.total / d.n AS avg_temperature,
       (SELECT sum(total) / sum(n) FROM days
        WHERE full_date BETWEEN d.full_date - 6 AND d.full_date) AS moving_avg_7d,
       (SELECT sum(total) / sum(n) FROM days WHERE year = d.year AND full_date <= d.full_date)
           AS avg_temp_ytd,
       CASE WHEN c.mean IS NULL THEN NULL
            WHEN coalesce(p.mean, 0) = 0 THEN 0
            ELSE (c.mean - p.mean) / abs(p.mean) END AS mom_change,
       high_cities, low_cities
FROM days d
JOIN flags ON flags.full_date = d.full_date
JOIN months c ON c.month_no = d.month_no
LEFT JOIN months p ON p.month_no = d.month_no - 1
WHERE d.full_date BETWEEN '2024-12-15' AND '2025-10-24'
