SELECT city_id, wall::DATE AS local_date, count(*) AS hourly_record_count,
       min(temp) AS min_temp_c, max(temp) AS max_temp_c, avg(temp) AS avg_temp_c,
       sum(rain) AS total_precipitation_mm
FROM ${locally_timed_facts}
GROUP BY ALL
