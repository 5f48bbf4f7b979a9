WITH readings AS (
    SELECT country, temp, humidity, rain, wind, pressure,
           unnest(['temperature_c', 'relative_humidity', 'precipitation_mm', 'wind_speed_kmh',
                   'surface_pressure_hpa']) AS measure,
           unnest([temp, humidity, rain, wind, pressure]) AS value
    FROM ${finite_facts} JOIN dim_city USING (city_id)
)
SELECT grouping(country) = 1 AS is_total, country, measure,
       count(value) AS readings, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS stddev_value,
       nullif(corr(value, temp), 'NaN') AS corr_temperature_c,
       nullif(corr(value, humidity), 'NaN') AS corr_relative_humidity,
       nullif(corr(value, rain), 'NaN') AS corr_precipitation_mm,
       nullif(corr(value, wind), 'NaN') AS corr_wind_speed_kmh,
       nullif(corr(value, pressure), 'NaN') AS corr_surface_pressure_hpa
FROM readings
GROUP BY measure, ROLLUP (country)
