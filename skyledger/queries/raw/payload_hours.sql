-- One row per element of `hourly.time` in the enclosing `listed`.
SELECT * EXCLUDE (i), (i - 1)::INT AS hour_index, hourly.time[i] AS local_time,
       [if(isnan(v), NULL, v)
        FOR v IN [hourly.temperature_2m[i], hourly.relative_humidity_2m[i], hourly.precipitation[i],
                  hourly.wind_speed_10m[i], hourly.surface_pressure[i]]] AS measures,
       measures[1] AS temperature_c, measures[2] AS relative_humidity,
       measures[3] AS precipitation_mm, measures[4] AS wind_speed_kmh,
       measures[5] AS surface_pressure_hpa
FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM listed)
