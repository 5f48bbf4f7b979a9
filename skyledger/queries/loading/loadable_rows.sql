-- The distinct staged rows that the fact table can hold.
SELECT DISTINCT * FROM ${parsed_staged}
WHERE metric_id <> '' AND city_id IS NOT NULL AND date_key IS NOT NULL AND instant IS NOT NULL
