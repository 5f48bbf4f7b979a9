WITH flagged AS (
    SELECT *, lag(timestamp_utc) OVER (PARTITION BY city_id, side ORDER BY timestamp_utc) AS prior,
           timestamp_utc > prior + INTERVAL 1 HOUR AS follows_pause
    FROM ${reading_sides}
    WHERE side <> 0
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause)
                  OVER (PARTITION BY city_id, side ORDER BY timestamp_utc) AS episode
    FROM flagged
)
SELECT city_id, if(side > 0, 'high', 'low') AS direction, min(timestamp_utc) AS start_utc,
       max(timestamp_utc) AS end_utc, count(*) AS readings,
       if(side > 0, max(temp6), min(temp6)) / 1e6 AS peak_temp_c
FROM numbered
GROUP BY city_id, side, episode
