WITH newest AS (
    SELECT * FROM ${clean_observations}
    QUALIFY row_number() OVER (
        PARTITION BY metric_id ORDER BY fetched_at DESC, payload_id DESC, hour_index DESC) = 1
)
SELECT r.city_id, r.date_key, count(*) AS raw_hours,
       count(*) FILTER (f.metric_id IS NULL) AS not_stored,
       count(f.metric_id) FILTER (
           [r.temperature_c, r.relative_humidity, r.precipitation_mm, r.wind_speed_kmh,
            r.surface_pressure_hpa] IS NOT DISTINCT FROM
           [if(isnan(v), NULL, v)
            FOR v IN [f.temperature_c, f.relative_humidity, f.precipitation_mm,
                      f.wind_speed_kmh, f.surface_pressure_hpa]]) AS matching,
       raw_hours - not_stored - matching AS differing
FROM newest r
LEFT JOIN fact_weather_metrics f ON f.metric_id = r.metric_id
GROUP BY r.city_id, r.date_key
