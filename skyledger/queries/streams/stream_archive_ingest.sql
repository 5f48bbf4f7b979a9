WITH offers AS ${accepted_dump_rows}
SELECT * EXCLUDE (last_turn), last_turn.fetched_at AS fetched_at FROM ${merged_facts}
