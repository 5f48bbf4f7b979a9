-- The mandatory checks for each `batch` of the enclosing `observations`.
SELECT batch, count(*) AS row_count,
       count(*) FILTER (metric_id IS NULL) AS null_keys,
       count(*) FILTER (metric_id = '') AS empty_keys,
       count(*) - count(DISTINCT [metric_id]) AS duplicate_keys,
       count(DISTINCT [o.city_id]) FILTER (c.city_id IS NULL) AS unknown_cities,
       count(*) FILTER (abs(temperature_c) > 60) AS bad_temperatures,
       count(*) FILTER (instant > fetched_at + INTERVAL 72 HOUR) AS beyond_horizon,
       count(*) FILTER (precipitation_mm < 0) AS negative_precipitation,
       CASE WHEN null_keys + empty_keys > 0 THEN 'key_present'
            WHEN duplicate_keys > 0 THEN 'key_unique'
            WHEN unknown_cities > 0 THEN 'known_cities'
            WHEN bad_temperatures > 0 THEN 'temperature_range'
            WHEN beyond_horizon > 0 THEN 'forecast_horizon'
            WHEN negative_precipitation > 0 THEN 'precipitation' END AS first_failure,
       first_failure IS NULL AS passed
FROM observations o
LEFT JOIN city_registry c ON c.city_id = o.city_id
GROUP BY batch
