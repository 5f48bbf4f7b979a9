WITH months AS (
    SELECT city_id, year, month, month_no, sum(temp6) AS total, count(temp) AS n
    FROM ${star_facts}
    GROUP BY ALL
),
figures AS (
    SELECT c.*, round(c.total / (c.n * 1e5))::BIGINT AS tenths,
           coalesce((c.total * p.n - p.total * c.n) * 1000 / nullif(abs(p.total) * c.n, 0), 0)
               AS per_mille
    FROM months c
    LEFT JOIN months p ON p.city_id = c.city_id AND p.month_no = c.month_no - 1
)
SELECT city_id, year, month, (tenths * 0.1) || '°C' AS avg_temp_display,
       if(n = 0, NULL, if(per_mille >= 0, '▲ ', '▼ ')
           || (round(abs(per_mille))::BIGINT * 0.1) || '%')
           AS mom_temp_display
FROM figures
