WITH marked AS (
    SELECT DISTINCT row_id, run_id, metric_id, s.city_id,
           concat_ws(',',
               CASE WHEN coalesce(metric_id, '') = '' THEN 'key' END,
               CASE WHEN c.city_id IS NULL THEN 'city' END,
               CASE WHEN instant IS NULL THEN 'time' END,
               CASE WHEN date_key IS NULL
                      OR instant IS NOT NULL AND date_key <> strftime(utc, '%Y%m%d')::BIGINT
                    THEN 'date' END,
               CASE WHEN instant > fetched_at + INTERVAL 72 HOUR THEN 'horizon' END,
               CASE WHEN abs(temperature_c) > 60 THEN 'temperature' END,
               CASE WHEN precipitation_mm < 0 THEN 'precipitation' END) AS reasons
    FROM ${parsed_staged} s
    LEFT JOIN city_registry c ON c.city_id = s.city_id
)
SELECT * FROM marked WHERE reasons <> ''
