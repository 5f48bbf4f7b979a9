WITH observations AS (SELECT run_id AS batch, * FROM ${parsed_staged})
SELECT batch AS run_id, * EXCLUDE (batch) FROM ${batch_checks}
