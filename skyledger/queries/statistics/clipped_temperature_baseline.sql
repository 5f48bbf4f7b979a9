WITH RECURSIVE survivors(city_id, value, pass) AS (
    SELECT city_id, temp6, 0 FROM ${finite_facts} WHERE temp IS NOT NULL
    UNION ALL
    SELECT city_id, value, pass + 1
    FROM (
        SELECT *, count(*) OVER city AS n, sum(value) OVER city AS total,
               sum(value * value) OVER city AS squares
        FROM survivors
        WINDOW city AS (PARTITION BY city_id)
    )
    WHERE pass < 5
      AND (value * n - total) * (value * n - total) <= 4 * (n * squares - total * total)
),
passes AS (
    SELECT city_id, pass, count(*) AS n, avg(value / 1e6) AS mean,
           stddev_pop(value / 1e6) AS deviation
    FROM survivors
    GROUP BY city_id, pass
)
SELECT city_id, max(n) AS readings, min(n) AS kept, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(mean, pass) AS baseline_avg, arg_max(deviation, pass) AS baseline_stddev
FROM passes
GROUP BY city_id
