WITH points AS MATERIALIZED (
    SELECT city_id, epoch_us(timestamp_utc) AS t, sum(temp6) AS total, count(*) AS n
    FROM ${finite_facts} WHERE temp IS NOT NULL GROUP BY ALL
),
hours AS (
    SELECT DISTINCT city_id, (t // 3600000000 + unnest(range(7))) * 3600000000 AS h FROM points
)
SELECT hours.city_id, timezone('UTC', make_timestamp(h)) AS hour_utc,
       round(if(a.t = b.t, a.total / a.n,
                (a.total * b.n * (b.t - h) + b.total * a.n * (h - a.t)) / (a.n * b.n * (b.t - a.t))
       )) / 1e6 AS temperature_c,
       a.t <> b.t AS interpolated
FROM hours
ASOF JOIN points a ON a.city_id = hours.city_id AND a.t <= h
ASOF JOIN points b ON b.city_id = hours.city_id AND b.t >= h
WHERE b.t - a.t <= 6 * 3600000000
