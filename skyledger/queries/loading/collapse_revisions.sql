WITH offers AS (
    SELECT DISTINCT * REPLACE (timestamp_utc AS instant),
           {fetched_at: fetched_at, row_id: row_id} AS turn
    FROM ${parsed_staged}
    WHERE metric_id <> ''
)
SELECT * EXCLUDE (first_turn, last_turn),
       first_turn.fetched_at AS first_fetched_at, last_turn.fetched_at AS last_fetched_at
FROM ${collapsed_offers}
JOIN (SELECT metric_id, count(*) AS versions FROM offers GROUP BY metric_id) USING (metric_id)
