-- The usable staged temperatures, each with its lead in hours and its key's settled value.
SELECT *, (epoch_us(instant) - epoch_us(fetched_at)) / 3.6e9 AS lead,
       arg_max(temperature_c, (fetched_at, row_id)) FILTER (instant <= fetched_at)
           OVER (PARTITION BY metric_id) AS settled
FROM (SELECT DISTINCT * FROM ${parsed_staged})
WHERE metric_id <> '' AND instant IS NOT NULL AND temperature_c BETWEEN -60 AND 60
