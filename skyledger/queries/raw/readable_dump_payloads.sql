-- The payloads of the dumps that are a JSON array of objects without an unreadable value.
WITH dumps AS (
    SELECT file_name,
           timezone('UTC', try_strptime(file_name, 'weather_raw_%Y-%m-%d_%H%M%S.json'))
               AS fetched_at,
           try_cast(content AS JSON) -> '$[*]' AS elements
    FROM archive_files
    WHERE regexp_full_match(file_name, 'weather_raw_\d{4}-\d\d-\d\d_\d{6}\.json')
),
elements AS (
    SELECT file_name, fetched_at, unnest(elements) AS document,
           (generate_subscripts(elements, 1) - 1)::INT AS payload_index
    FROM dumps
    WHERE fetched_at IS NOT NULL
),
documents AS (
    SELECT *, json_type(document) = 'OBJECT' AS is_object,
           document ->> 'city_id' AS city_id, document ->> 'city_name' AS city_name,
           document ->> 'country' AS country, document ->> 'timezone' AS timezone
    FROM elements
)
SELECT * FROM ${typed_documents}
QUALIFY bool_and(is_object AND NOT unreadable) OVER (PARTITION BY file_name)
