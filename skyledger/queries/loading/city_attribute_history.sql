WITH fetches AS (
    SELECT city_id, fetched_at, city_name, country, timezone
    FROM staged_observations
    WHERE city_id IS NOT NULL AND city_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, fetched_at ORDER BY row_id) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY city_id, city_name, country, timezone ORDER BY fetched_at)
        AS island
    FROM fetches
)
SELECT city_id, (row_number() OVER city)::INT AS version, city_name, country, timezone,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER city AS valid_to,
       count(*) AS fetches
FROM islands
GROUP BY city_id, city_name, country, timezone, island
WINDOW city AS (PARTITION BY city_id ORDER BY min(fetched_at))
