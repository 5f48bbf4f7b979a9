WITH fetches AS (
    SELECT *, run_at > lag(run_at) OVER (PARTITION BY city_id ORDER BY run_at) + INTERVAL 2 HOUR
                  AS follows_outage
    FROM (SELECT DISTINCT city_id, run_at FROM forecast_responses WHERE http_status = 200)
)
SELECT city_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS fetches
FROM (
    SELECT *,
           count(*) FILTER (follows_outage) OVER (PARTITION BY city_id ORDER BY run_at) AS outages
    FROM fetches
)
GROUP BY city_id, outages
