SELECT city_id, city_name, country, timezone
FROM staged_observations
WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY fetched_at, row_id) = 1
