WITH offers AS ${accepted_dump_rows}
SELECT * EXCLUDE (first_turn, last_turn),
       first_turn.file_name AS first_file, last_turn.file_name AS source_file
FROM ${collapsed_offers}
