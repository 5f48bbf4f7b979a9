WITH payloads AS (FROM forecast_payloads),
offers AS (
    SELECT *, {fetched_at: fetched_at, payload_id: payload_id, hour_index: hour_index} AS turn
    FROM ${cleaned_hours}
)
SELECT * EXCLUDE (first_turn, last_turn),
       last_turn.fetched_at AS fetched_at, last_turn.payload_id AS payload_id
FROM ${collapsed_offers}
