WITH payloads AS MATERIALIZED ${run_payloads},
observations AS MATERIALIZED ${cleaned_hours},
runs AS (
    SELECT run_id, min(run_at) AS run_at, count(DISTINCT c.city_id) AS cities
    FROM forecast_responses r LEFT JOIN city_registry c ON c.city_id = r.city_id
    GROUP BY run_id
),
marked AS (
    SELECT runs.*, first_failure,
           CASE WHEN run_id IN (SELECT run_id FROM ${decided_requests}
                                WHERE outcome NOT IN ('ok', 'unknown_city')) THEN 'extract_failed'
                WHEN run_id IN (SELECT run_id FROM ${screened_payloads}
                                WHERE unreadable OR reason IS NOT NULL) THEN 'clean_failed'
                WHEN NOT passed THEN 'check_failed'
                ELSE 'loaded' END AS outcome
    FROM runs LEFT JOIN ${batch_checks} ON batch = run_id
)
SELECT j.run_id, j.run_at, j.cities, j.outcome,
       if(j.outcome = 'check_failed', first_failure, NULL) AS failed_check,
       count(o.metric_id) AS fact_rows, count(DISTINCT o.date_key) AS date_rows,
       count(DISTINCT o.city_id) AS city_rows
FROM marked j LEFT JOIN observations o ON o.run_id = if(j.outcome = 'loaded', j.run_id, NULL)
GROUP BY ALL
