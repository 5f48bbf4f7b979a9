WITH steps AS (
    SELECT row_id, s.metric_id, fetched_at,
           [s.temperature_c, s.relative_humidity, s.precipitation_mm, s.wind_speed_kmh,
            s.surface_pressure_hpa] AS new_values,
           coalesce(lag(new_values) OVER (PARTITION BY s.metric_id ORDER BY fetched_at, row_id),
                    f.stored_values) AS old_values
    FROM ${loadable_rows} s
    LEFT JOIN (
        SELECT metric_id,
               [if(isnan(v), NULL, v)
                FOR v IN [temperature_c, relative_humidity, precipitation_mm,
                          wind_speed_kmh, surface_pressure_hpa]] AS stored_values
        FROM fact_weather_metrics
    ) f ON f.metric_id = s.metric_id
)
SELECT row_id, metric_id, fetched_at, if(old_values IS NULL, 'insert', 'update') AS change_type,
       if(old_values IS NULL, NULL,
          len([i FOR i IN range(1, 6) IF old_values[i] IS DISTINCT FROM new_values[i]]))::INT
           AS changed_measures,
       old_values[1] AS old_temperature_c, new_values[1] AS new_temperature_c
FROM steps
WHERE old_values IS DISTINCT FROM new_values
