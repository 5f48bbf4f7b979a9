-- Staged rows with null for NaN, the instant of a well-formed time, and the date of a real key.
SELECT * REPLACE (if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
                  if(isnan(relative_humidity), NULL, relative_humidity) AS relative_humidity,
                  if(isnan(precipitation_mm), NULL, precipitation_mm) AS precipitation_mm,
                  if(isnan(wind_speed_kmh), NULL, wind_speed_kmh) AS wind_speed_kmh,
                  if(isnan(surface_pressure_hpa), NULL, surface_pressure_hpa)
                      AS surface_pressure_hpa),
       try_strptime(timestamp_utc, '%Y-%m-%dT%H:%M:%SZ') AS utc,
       if(strftime(utc, '%Y-%m-%dT%H:%M:%SZ') = timestamp_utc, timezone('UTC', utc), NULL)
           AS instant,
       if(date_key BETWEEN 10000000 AND 99999999,
          try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS full_date
FROM staged_observations
