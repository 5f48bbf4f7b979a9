-- The observations in those of the enclosing `payloads` that can be cleaned.
WITH listed AS MATERIALIZED (SELECT * FROM ${screened_payloads} WHERE reason IS NULL)
SELECT *,
       strptime(local_time, '%Y-%m-%dT%H:%M') AS wall,
       timezone(timezone, wall) AS instant,
       timezone('UTC', instant) AS utc,
       date_diff('minute', utc, wall) AS ahead,
       md5(city_id || '_' || strftime(utc, '%Y-%m-%dT%H:%M:%S+00:00')) AS metric_id,
       strftime(utc, '%Y%m%d')::BIGINT AS date_key,
       printf('%s:00%s%02d%02d', local_time, if(ahead < 0, '-', '+'),
              abs(ahead) // 60, abs(ahead) % 60) AS timestamp_local
FROM ${payload_hours}
