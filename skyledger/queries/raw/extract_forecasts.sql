SELECT run_id, city_id, response_id, fetched_at,
       strftime(timezone('UTC', fetched_at), 'weather_raw_%Y-%m-%d_%H%M%S.json') AS dump_name,
       city_name, country, timezone,
       coalesce(json_array_length(body, '$.hourly.time'), 0)::INT AS hour_count
FROM ${complete_run_payloads}
