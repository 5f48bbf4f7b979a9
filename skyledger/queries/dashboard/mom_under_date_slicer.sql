WITH f AS (SELECT * FROM ${star_facts} WHERE country IN ('Avrenland', 'Brelmark')),
periods AS (
    SELECT city_name, year, month, month_no, period,
           sum(temp6) / (count(temp) * 1e6) AS temp,
           sum(humidity6) / (count(humidity) * 1e6) AS humidity
    FROM f JOIN (VALUES
        ('chosen', DATE '2024-11-15', DATE '2025-10-24'),
        ('earlier', DATE '2024-10-15', DATE '2025-09-24')
    ) ranges (period, first_day, last_day) ON full_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT c.city_name, c.year, c.month, c.temp AS avg_temperature, p.temp AS previous_temperature,
       if(c.temp IS NULL, NULL, coalesce((c.temp - p.temp) / nullif(abs(p.temp), 0), 0))
           AS temp_change,
       c.humidity AS avg_humidity, p.humidity AS previous_humidity,
       if(c.humidity IS NULL, NULL,
          coalesce((c.humidity - p.humidity) / nullif(abs(p.humidity), 0), 0)) AS humidity_change
FROM periods c
LEFT JOIN periods p
    ON p.period = 'earlier' AND p.city_name = c.city_name AND p.month_no = c.month_no - 1
WHERE c.period = 'chosen'
