WITH lists AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, len(hourly.time) AS hours,
           unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m',
                   'surface_pressure']) AS metric,
           unnest(['°C', '%', 'mm', 'km/h', 'hPa']) AS expected_unit,
           unnest([hourly_units.temperature_2m, hourly_units.relative_humidity_2m,
                   hourly_units.precipitation, hourly_units.wind_speed_10m,
                   hourly_units.surface_pressure]) AS unit,
           unnest([hourly.temperature_2m, hourly.relative_humidity_2m, hourly.precipitation,
                   hourly.wind_speed_10m, hourly.surface_pressure]) AS vals
    FROM forecast_payloads
    WHERE len(hourly.time) > 0
)
SELECT fetch_date, metric, count(*) AS payloads,
       count(*) FILTER (vals IS NULL) AS absent_lists,
       count(*) FILTER (len(vals) < hours) AS short_lists,
       count(*) FILTER (len(vals) > hours) AS long_lists,
       sum(len([i FOR i IN generate_series(1, hours) IF vals[i] IS NULL OR isnan(vals[i])]))::BIGINT
           AS missing_values,
       count(*) FILTER (unit <> expected_unit) AS other_units
FROM lists
GROUP BY fetch_date, metric
