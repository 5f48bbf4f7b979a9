WITH days AS (
    SELECT city_id, full_date, month_no, sum(temp6) AS total, count(temp) AS n
    FROM ${star_facts}
    GROUP BY ALL
),
means AS (
    SELECT city_id, full_date,
           (SELECT sum(total) / (sum(n) * 1e6) FROM days o
            WHERE o.city_id = d.city_id AND o.month_no = d.month_no AND o.full_date <= d.full_date)
               AS current_avg,
           (SELECT sum(total) / (sum(n) * 1e6) FROM days o
            WHERE o.city_id = d.city_id AND o.month_no = d.month_no - 1
              AND (day(o.full_date) <= day(d.full_date) OR d.full_date = last_day(d.full_date)))
               AS previous_avg
    FROM days d
)
SELECT *, CASE WHEN current_avg IS NULL THEN NULL
               WHEN coalesce(previous_avg, 0) = 0 THEN 0
               ELSE (current_avg - previous_avg) / abs(previous_avg) END AS mom_change
FROM means
