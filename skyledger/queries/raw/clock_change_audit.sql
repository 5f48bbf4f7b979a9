WITH payloads AS (FROM forecast_payloads)
SELECT payload_id, hour_index, city_id, timezone, local_time,
       CASE WHEN timezone(timezone, instant) <> wall THEN 'skipped'
            WHEN wall IN [timezone(timezone, instant - to_minutes(m)) FOR m IN [30, 60, 120]]
                THEN 'repeated' END AS kind,
       instant AS timestamp_utc,
       count(*) OVER (PARTITION BY payload_id, instant) > 1 AS collides
FROM ${cleaned_hours}
QUALIFY kind IS NOT NULL
