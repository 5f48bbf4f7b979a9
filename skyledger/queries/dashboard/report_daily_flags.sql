WITH readings AS (
    SELECT city_name AS subject, full_date AS period, temp6 AS value FROM ${star_facts}
)
SELECT subject AS city_name, period AS full_date, mean AS avg_temperature,
       ['🔵 Low Drop', '✅ Normal', '🔴 High Spike'][side + 2] AS flag
FROM ${period_sides}
