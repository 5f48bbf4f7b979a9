SELECT grain, period, count(DISTINCT city_id) AS cities, count(*) AS total_records,
       avg(temp) AS avg_temperature, avg(humidity) AS avg_humidity,
       sum(rain) AS total_precipitation, avg(wind) AS avg_wind_speed
FROM (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'day']) AS grain,
           unnest(['all', year::VARCHAR, year || '-Q' || quarter, strftime(full_date, '%Y-%m'),
                   full_date::VARCHAR]) AS period
    FROM ${star_facts}
)
GROUP BY grain, period
