WITH loaded AS MATERIALIZED (SELECT run_id FROM ${etl_run_outcomes} WHERE outcome = 'loaded'),
payloads AS MATERIALIZED (SELECT * FROM ${run_payloads} SEMI JOIN loaded USING (run_id)),
offers AS (SELECT *, {fetched_at: fetched_at, run_id: run_id} AS turn FROM ${cleaned_hours})
SELECT * EXCLUDE (last_turn) FROM ${merged_facts}
