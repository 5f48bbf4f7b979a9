-- Per `subject` of the enclosing `readings`, the baseline of `value`, which is in millionths.
-- A mean s / m leaves the band if (s * n - total * m)^2 > 4 * m^2 * scatter.
SELECT subject, count(value) AS n, sum(value) AS total,
       n * sum(value * value) - total * total AS scatter,
       total / (n * 1e6) AS baseline_avg, sqrt(scatter) / (n * 1e6) AS baseline_stddev
FROM readings
GROUP BY subject
