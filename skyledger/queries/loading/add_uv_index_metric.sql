WITH payloads AS (SELECT * FROM forecast_payloads WHERE hourly.uv_index IS NOT NULL),
latest AS (
    SELECT metric_id,
           if(isnan(hourly.uv_index[hour_index + 1]), NULL, hourly.uv_index[hour_index + 1])
               AS uv_index
    FROM ${cleaned_hours}
    QUALIFY row_number() OVER (
        PARTITION BY metric_id ORDER BY fetched_at DESC, payload_id DESC, hour_index DESC) = 1
)
SELECT * FROM fact_weather_metrics LEFT JOIN latest USING (metric_id)
