WITH offers AS (SELECT *, {fetched_at: fetched_at, row_id: row_id} AS turn FROM ${loadable_rows})
SELECT * EXCLUDE (last_turn) FROM ${merged_facts}
