WITH f AS (
    SELECT *, full_date BETWEEN '2025-10-01' AND '2025-10-24' AS chosen,
           full_date BETWEEN '2025-09-01' AND '2025-09-24' AS earlier
    FROM ${star_facts}
),
readings AS (
    SELECT [city_name, 'temp'] AS subject, chosen AS period, temp6 AS value FROM f
    UNION ALL
    SELECT [city_name, 'humidity'], chosen, humidity6 FROM f
),
sides AS (SELECT subject, side FROM ${period_sides} WHERE period),
names AS (
    SELECT city_name, count(*) FILTER (chosen) AS total_records,
           sum(temp6) FILTER (chosen) AS total, count(temp) FILTER (chosen) AS n,
           sum(temp6) FILTER (earlier) AS earlier_total, count(temp) FILTER (earlier) AS earlier_n,
           avg(humidity) FILTER (chosen) AS avg_humidity,
           avg(humidity) FILTER (earlier) AS earlier_humidity,
           sum(rain6) FILTER (chosen) / 1e6 AS total_precipitation,
           avg(wind) FILTER (chosen) AS avg_wind_speed,
           avg(temp) FILTER (full_date BETWEEN '2025-01-01' AND '2025-10-24') AS avg_temp_ytd,
           avg(temp) FILTER (full_date BETWEEN '2025-10-01' AND '2025-10-24') AS avg_temp_mtd,
           avg(temp) FILTER (full_date BETWEEN '2025-10-18' AND '2025-10-24') AS moving_avg_7d,
           avg(temp) FILTER (full_date BETWEEN '2025-09-25' AND '2025-10-24') AS moving_avg_30d,
           if(n = 0, NULL, coalesce((total * earlier_n - earlier_total * n) * 1000
                                    / nullif(abs(earlier_total) * n, 0), 0)) AS per_mille
    FROM f
    GROUP BY city_name
    HAVING total_records > 0
)
SELECT city_name, total_records, total / (n * 1e6) AS avg_temperature, avg_humidity,
       total_precipitation, avg_wind_speed, avg_temp_ytd, avg_temp_mtd, moving_avg_7d,
       moving_avg_30d, per_mille / 1000 AS mom_temp_change,
       if(avg_humidity IS NULL, NULL,
          coalesce((avg_humidity - earlier_humidity) / nullif(abs(earlier_humidity), 0), 0))
           AS mom_humidity_change,
       ['🔵 Low Drop', '✅ Normal', '🔴 High Spike'][t.side + 2] AS temp_flag,
       ['✅ Normal', '✅ Normal', '🔴 High'][h.side + 2] AS humidity_flag,
       if(n = 0, NULL, dense_rank() OVER (ORDER BY avg_temperature DESC NULLS LAST)) AS temp_rank,
       if(total_precipitation IS NULL, NULL,
          dense_rank() OVER (ORDER BY total_precipitation DESC NULLS LAST)) AS rain_rank,
       (round(total / (n * 1e5))::BIGINT * 0.1) || '°C' AS avg_temp_display,
       if(per_mille >= 0, '▲ ', '▼ ') || (round(abs(per_mille))::BIGINT * 0.1) || '%'
           AS mom_temp_display
FROM names
JOIN sides t ON t.subject = [city_name, 'temp']
JOIN sides h ON h.subject = [city_name, 'humidity']
