WITH offered AS (
    SELECT DISTINCT run_id, unnest(['dim_date', 'dim_city', 'fact_weather_metrics']) AS tbl,
           unnest([date_key::VARCHAR, city_id, metric_id]) AS key
    FROM ${parsed_staged}
    WHERE run_id IN (SELECT run_id FROM ${quality_gate} WHERE passed)
      AND city_name IS NOT NULL AND full_date IS NOT NULL AND instant IS NOT NULL
),
kept(tbl, key) AS (
    SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_city', city_id FROM dim_city
    UNION ALL SELECT 'fact_weather_metrics', metric_id FROM fact_weather_metrics
),
counts AS (
    SELECT tbl,
           (SELECT count(*) FROM kept WHERE tbl = t.tbl) AS rows_before,
           (SELECT count(*) FROM offered WHERE tbl = t.tbl) AS rows_offered,
           (SELECT count(DISTINCT key) FROM offered ANTI JOIN kept USING (tbl, key)
            WHERE tbl = t.tbl) AS rows_inserted
    FROM (VALUES ('dim_date'), ('dim_city'), ('fact_weather_metrics')) t(tbl)
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
