SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY row_id))::INT AS offender_no,
       row_id, city_id, timestamp_utc, temperature_c,
       count(*) OVER (PARTITION BY run_id) AS offender_count
FROM staged_observations
WHERE abs(temperature_c) > 60 AND NOT isnan(temperature_c)
QUALIFY offender_no <= 5
