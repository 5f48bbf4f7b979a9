SELECT *, false AS inserted FROM dim_city
UNION ALL
SELECT city_id, city_name, country, timezone, true
FROM staged_observations ANTI JOIN dim_city USING (city_id)
WHERE city_id IS NOT NULL AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY fetched_at, row_id) = 1
