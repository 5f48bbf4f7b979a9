SELECT to_timestamp(floor(epoch(run_at) / 3600) * 3600) AS hour_utc,
       count(DISTINCT (run_id, city_id)) AS requests,
       count(*) AS attempts,
       count(*) FILTER (http_status = 200) AS ok,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       attempts - ok - timeouts - throttled - server_errors AS other_errors,
       avg(elapsed_ms) AS avg_elapsed_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100]
           AS p95_elapsed_ms
FROM (SELECT DISTINCT * FROM forecast_responses)
GROUP BY 1
