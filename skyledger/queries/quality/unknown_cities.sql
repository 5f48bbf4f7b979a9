SELECT city_id, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM staged_observations s
WHERE NOT EXISTS (SELECT 1 FROM city_registry c WHERE c.city_id = s.city_id)
GROUP BY city_id
