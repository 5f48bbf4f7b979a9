-- The observations of the dumps that can be read and cleaned, and that pass the checks.
WITH payloads AS MATERIALIZED (SELECT file_name AS batch, * FROM ${readable_dump_payloads}),
observations AS MATERIALIZED ${cleaned_hours}
SELECT *, {fetched_at: fetched_at, file_name: file_name} AS turn
FROM observations
WHERE batch IN (SELECT batch FROM ${batch_checks} WHERE passed)
  AND batch NOT IN (SELECT batch FROM ${screened_payloads} WHERE reason IS NOT NULL)
