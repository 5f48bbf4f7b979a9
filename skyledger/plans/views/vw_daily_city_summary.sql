-- One row per city and UTC date, with its weather rounded to two places. Finite values count as
-- decimals of six places, and in floating point only where no decimal holds their sum.
WITH readings AS (
    SELECT date_key, city_id,
        if(abs(temperature_c) < double('inf'), temperature_c, NULL) AS temp,
        if(abs(relative_humidity) < double('inf'), relative_humidity, NULL) AS humidity,
        if(abs(precipitation_mm) < double('inf'), precipitation_mm, NULL) AS rain,
        if(abs(wind_speed_kmh) < double('inf'), wind_speed_kmh, NULL) AS wind,
        if(abs(surface_pressure_hpa) < double('inf'), surface_pressure_hpa, NULL) AS pressure,
        try_cast(temp AS DECIMAL(38, 6)) AS temp6,
        try_cast(humidity AS DECIMAL(38, 6)) AS humidity6,
        try_cast(rain AS DECIMAL(38, 6)) AS rain6,
        try_cast(wind AS DECIMAL(38, 6)) AS wind6,
        try_cast(pressure AS DECIMAL(38, 6)) AS pressure6
    FROM fact_weather_metrics
), sums AS (
    SELECT date_key, city_id, count(*) AS hourly_record_count,
        max(temp) AS warmest, min(temp) AS coldest,
        CAST(array(
            (try_sum(temp6), count(temp), max(abs(temp)), avg(temp)),
            (try_sum(humidity6), count(humidity), max(abs(humidity)), avg(humidity)),
            (try_sum(rain6), 1L, max(abs(rain)), sum(rain)),
            (try_sum(wind6), count(wind), max(abs(wind)), avg(wind)),
            (try_sum(pressure6), count(pressure), max(abs(pressure)), avg(pressure))
        ) AS ARRAY<STRUCT<total: DECIMAL(38, 6), n: LONG, size: DOUBLE, rough: DOUBLE>>) AS ratios
    FROM readings
    GROUP BY date_key, city_id
), city_days AS (
    -- Cutting a quotient off after six places leaves it on the same side of every half.
    SELECT *, transform(ratios, r -> coalesce(
        if(r.size < 1e32, round((r.total - r.total % (r.n * 0.000001)) / r.n, 2), NULL),
        round(r.rough, 2)
    )) AS rounded
    FROM sums
)
SELECT date_key, full_date, year, month, month_name, quarter, is_weekend,
    city_id, city_name, country, timezone, hourly_record_count,
    rounded[0] AS avg_temp_c,
    round(round(warmest, 6), 2) AS max_temp_c,
    round(round(coldest, 6), 2) AS min_temp_c,
    rounded[1] AS avg_humidity_pct,
    rounded[2] AS total_precipitation_mm,
    rounded[3] AS avg_wind_speed_kmh,
    rounded[4] AS avg_pressure_hpa
FROM city_days JOIN dim_date USING (date_key) JOIN dim_city USING (city_id)
