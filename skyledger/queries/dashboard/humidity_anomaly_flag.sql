WITH readings AS (
    SELECT city_id AS subject, full_date AS period, humidity6 AS value FROM ${star_facts}
)
SELECT subject AS city_id, period AS full_date, mean AS avg_humidity, baseline_avg, baseline_stddev,
       ['✅ Normal', '✅ Normal', '🔴 High'][side + 2] AS flag
FROM ${period_sides}
