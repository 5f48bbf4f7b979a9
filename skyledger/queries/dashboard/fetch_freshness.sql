WITH judged AS MATERIALIZED (
    SELECT city_id, fetched_at, instant, passed
    FROM ${parsed_staged} JOIN ${quality_gate} USING (run_id)
),
covered AS (
    SELECT false AS is_total, city_id, fetched_at, instant, passed
    FROM city_registry LEFT JOIN judged USING (city_id)
    UNION ALL SELECT true, NULL, fetched_at, instant, passed FROM judged
    UNION ALL SELECT true, NULL, NULL, NULL, NULL
)
SELECT is_total, city_id, max(fetched_at) AS last_fetched_at,
       max(fetched_at) FILTER (passed) AS last_accepted_at,
       max(instant) FILTER (passed) AS latest_utc,
       (epoch_us(TIMESTAMPTZ '2025-11-04 00:00:00Z') - epoch_us(last_accepted_at)) / 3.6e9
           AS age_hours,
       coalesce(age_hours > 2, true) AS is_stale,
       is_stale AND coalesce(latest_utc >= TIMESTAMPTZ '2025-11-03 22:00:00Z', false)
           AS hidden_by_forecast
FROM covered
GROUP BY is_total, city_id
