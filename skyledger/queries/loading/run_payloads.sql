-- The typed payloads of the complete runs.
WITH documents AS (SELECT run_id AS batch, *, body::JSON AS document FROM ${complete_run_payloads})
SELECT * EXCLUDE (body) FROM ${typed_documents}
