-- The enclosing `payloads`, with the reason why each cannot be cleaned.
SELECT *,
       list_position([strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = t IS TRUE
                      FOR t IN hourly.time], false) AS first_bad,
       CASE WHEN city_id IS NULL OR city_name IS NULL OR country IS NULL OR timezone IS NULL
                THEN 'missing_field'
            WHEN timezone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
            WHEN first_bad > 0 THEN 'bad_time' END AS reason
FROM payloads
