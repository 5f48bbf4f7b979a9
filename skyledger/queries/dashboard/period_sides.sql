-- Per `subject` and `period` of the enclosing `readings`: the mean, and its side of the band.
SELECT subject, period, s / (m * 1e6) AS mean, baseline_avg, baseline_stddev,
       s * n - total * m AS gap, sign(gap) * (gap * gap > 4 * m * m * scatter)::INT AS side
FROM (SELECT subject, period, sum(value) AS s, count(value) AS m FROM readings GROUP BY ALL)
JOIN ${baselines} USING (subject)
