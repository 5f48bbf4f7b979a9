-- The successful requests of the runs in which no request for a registered city failed.
SELECT * FROM ${decided_requests}
WHERE outcome <> 'unknown_city'
QUALIFY bool_and(outcome = 'ok') OVER (PARTITION BY run_id)
