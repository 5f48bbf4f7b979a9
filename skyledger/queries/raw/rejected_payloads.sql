WITH payloads AS (FROM forecast_payloads)
SELECT payload_id, fetched_at, city_id, reason,
       if(reason = 'bad_time', first_bad - 1, NULL)::INT AS bad_index,
       if(reason = 'bad_time', hourly.time[first_bad], NULL) AS bad_value
FROM ${screened_payloads}
WHERE reason IS NOT NULL
