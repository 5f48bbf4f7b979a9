-- One row per run and city: the deciding response, the retries before it, and the outcome.
WITH counted AS (
    SELECT *,
           coalesce(http_status NOT IN (429, 500, 502, 503, 504), false) AS decides,
           row_number() OVER (PARTITION BY run_id, city_id ORDER BY attempt, response_id) AS turn
    FROM (SELECT DISTINCT * FROM forecast_responses WHERE attempt <= 4)
),
deciding AS (
    SELECT * FROM counted WHERE decides QUALIFY turn = min(turn) OVER (PARTITION BY run_id, city_id)
)
SELECT asked.run_id, asked.city_id, d.response_id, d.http_status, d.run_at AS fetched_at, d.body,
       c.city_name, c.country, c.timezone,
       coalesce(d.turn - 1, (SELECT count(*) FROM counted
                             WHERE run_id = asked.run_id AND city_id = asked.city_id)) AS retried,
       CASE WHEN c.city_id IS NULL THEN 'unknown_city'
            WHEN d.response_id IS NULL THEN 'exhausted'
            WHEN d.http_status <> 200 THEN 'refused'
            WHEN json_type(try_cast(d.body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT run_id, city_id FROM forecast_responses) asked
LEFT JOIN deciding d ON d.run_id = asked.run_id AND d.city_id = asked.city_id
LEFT JOIN city_registry c ON c.city_id = asked.city_id
