-- Every joined fact with the side of its city's temperature band on which it lies.
WITH readings AS (SELECT *, city_id AS subject, temp6 AS value FROM ${star_facts})
SELECT *, value * n - total AS gap, sign(gap) * (gap * gap > 4 * scatter)::INT AS side
FROM readings JOIN ${baselines} USING (subject)
