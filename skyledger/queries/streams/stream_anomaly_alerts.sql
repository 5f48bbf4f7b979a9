WITH readings AS (SELECT city_id AS subject, temp6 AS value FROM ${finite_facts}),
arrivals AS (
    SELECT *, round(temperature_c * 1e6)::HUGEINT * n - total AS gap
    FROM ${parsed_staged} JOIN ${baselines} ON subject = city_id
    WHERE instant IS NOT NULL AND temperature_c BETWEEN -60 AND 60
)
SELECT DISTINCT city_id, instant AS timestamp_utc, if(gap > 0, 'high', 'low') AS direction,
       baseline_avg, baseline_stddev
FROM arrivals
WHERE gap * gap > 4 * scatter
