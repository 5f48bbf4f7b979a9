WITH observations AS (
    SELECT 0 AS batch, * REPLACE (TIMESTAMPTZ '2025-10-31 00:00:00+00' AS fetched_at)
    FROM ${parsed_staged}
),
lines(check_name, column_name, place) AS (
    VALUES ('key_null', 'metric_id', 1), ('key_empty', 'metric_id', 2),
           ('key_unique', 'metric_id', 3),
           ('known_cities', 'city_id', 4), ('temperature_range', 'temperature_c', 5),
           ('forecast_horizon', 'timestamp_utc', 6), ('precipitation', 'precipitation_mm', 7)
),
totals AS (
    SELECT [null_keys, empty_keys, duplicate_keys, unknown_cities, bad_temperatures, beyond_horizon,
            negative_precipitation] AS counts
    FROM ${batch_checks}
)
SELECT check_name, column_name, coalesce(counts[place], 0) AS violations, violations = 0 AS passed
FROM lines LEFT JOIN totals ON true
