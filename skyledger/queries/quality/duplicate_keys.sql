SELECT metric_id, count(*) AS cnt, count(DISTINCT run_id) AS run_count, max(in_run) AS max_in_run
FROM (SELECT *, count(*) OVER (PARTITION BY metric_id, run_id) AS in_run FROM staged_observations)
WHERE metric_id IS NOT NULL
GROUP BY metric_id
HAVING cnt > 1
