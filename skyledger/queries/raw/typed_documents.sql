-- The rows of the enclosing `documents`, with the lists of their JSON `document` given types.
WITH loose AS (
    SELECT * EXCLUDE (document),
           document ->> '$.hourly.time[*]' AS times,
           [document -> '$.hourly.temperature_2m[*]',
            document -> '$.hourly.relative_humidity_2m[*]',
            document -> '$.hourly.precipitation[*]',
            document -> '$.hourly.wind_speed_10m[*]',
            document -> '$.hourly.surface_pressure[*]'] AS lists
    FROM documents
),
coerced AS (
    SELECT *,
           [[CASE json_type(v) WHEN 'BOOLEAN' THEN (v::BOOLEAN)::DOUBLE
                               ELSE try_cast(v ->> '$' AS DOUBLE) END FOR v IN l]
            FOR l IN lists] AS numbers,
           [v ->> '$' FOR v IN flatten([l[1:len(times)] FOR l IN lists])
            IF json_type(v) = 'VARCHAR'] AS texts
    FROM loose
)
SELECT * EXCLUDE (times, lists, numbers, texts),
       {time: times, temperature_2m: numbers[1], relative_humidity_2m: numbers[2],
        precipitation: numbers[3], wind_speed_10m: numbers[4],
        surface_pressure: numbers[5]} AS hourly,
       len([t FOR t IN texts
            IF NOT regexp_full_match(t, 'NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]) > 0
           AS unreadable
FROM coerced
