-- Facts with each finite measure under a short name, and under that name plus 6 in millionths.
SELECT *,
       if(isfinite(temperature_c), temperature_c, NULL) AS temp,
       round(temp * 1e6)::HUGEINT AS temp6,
       if(isfinite(relative_humidity), relative_humidity, NULL) AS humidity,
       round(humidity * 1e6)::HUGEINT AS humidity6,
       if(isfinite(precipitation_mm), precipitation_mm, NULL) AS rain,
       round(rain * 1e6)::HUGEINT AS rain6,
       if(isfinite(wind_speed_kmh), wind_speed_kmh, NULL) AS wind,
       round(wind * 1e6)::HUGEINT AS wind6,
       if(isfinite(surface_pressure_hpa), surface_pressure_hpa, NULL) AS pressure,
       round(pressure * 1e6)::HUGEINT AS pressure6
FROM fact_weather_metrics
