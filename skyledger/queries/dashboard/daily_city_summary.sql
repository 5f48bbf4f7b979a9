SELECT date_key, full_date, year, month, month_name, quarter, is_weekend,
       city_id, city_name, country, timezone,
       count(*) AS hourly_record_count,
       round(sum(temp6) / (count(temp) * 1e4)) / 100 AS avg_temp_c,
       round(max(temp6) / 1e4) / 100 AS max_temp_c,
       round(min(temp6) / 1e4) / 100 AS min_temp_c,
       round(sum(humidity6) / (count(humidity) * 1e4)) / 100 AS avg_humidity_pct,
       round(sum(rain6) / 1e4) / 100 AS total_precipitation_mm,
       round(sum(wind6) / (count(wind) * 1e4)) / 100 AS avg_wind_speed_kmh,
       round(sum(pressure6) / (count(pressure) * 1e4)) / 100 AS avg_pressure_hpa
FROM ${star_facts}
GROUP BY ALL
