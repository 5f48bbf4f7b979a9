SELECT run_id, city_id, outcome, response_id, http_status, retried FROM ${decided_requests}
