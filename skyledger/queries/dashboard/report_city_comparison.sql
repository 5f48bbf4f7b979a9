WITH readings AS (
    SELECT city_name AS subject, full_date BETWEEN '2025-10-21' AND '2025-10-23' AS period,
           temp6 AS value, rain6
    FROM ${star_facts}
)
SELECT subject AS city_name, mean AS avg_temperature,
       (SELECT sum(rain6) / 1e6 FROM readings r WHERE r.subject = p.subject AND r.period)
           AS total_precipitation,
       baseline_avg, baseline_stddev, ['🔵 Low Drop', '✅ Normal', '🔴 High Spike'][side + 2] AS flag
FROM ${period_sides} p
WHERE period
