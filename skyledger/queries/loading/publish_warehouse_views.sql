WITH offers AS MATERIALIZED (
    SELECT *, {fetched_at: fetched_at, row_id: row_id} AS turn FROM ${loadable_rows}
    WHERE run_id IN (SELECT run_id FROM ${quality_gate} WHERE passed)
      AND city_name IS NOT NULL AND full_date IS NOT NULL
),
names AS (
    SELECT city_id, city_name FROM dim_city
    UNION ALL
    SELECT city_id, first(city_name ORDER BY turn) FROM offers ANTI JOIN dim_city USING (city_id)
    GROUP BY city_id
),
dates AS (
    SELECT date_key, full_date FROM dim_date
    UNION
    SELECT date_key, full_date FROM offers ANTI JOIN dim_date USING (date_key)
),
stages AS (
    SELECT 'before' AS stage, DATE '2025-10-24' AS today, *
    FROM fact_weather_metrics JOIN dim_city USING (city_id) LEFT JOIN dim_date USING (date_key)
    UNION ALL BY NAME
    SELECT 'after' AS stage, DATE '2025-11-04' AS today, *
    FROM ${merged_facts} JOIN names USING (city_id) LEFT JOIN dates USING (date_key)
),
facts AS MATERIALIZED (
    SELECT *, timezone('UTC', timestamp_utc)::DATE AS day,
           round(if(isfinite(temperature_c), temperature_c, NULL) * 1e6)::HUGEINT AS temp6
    FROM stages
),
selected (stage, view_name, city_name, day, temp6) AS (
    SELECT stage, 'vw_daily_city_summary', city_name, full_date,
           round(sum(temp6) / (count(temp6) * 1e4)) * 1e4
    FROM facts WHERE full_date IS NOT NULL GROUP BY stage, city_id, city_name, date_key, full_date
    UNION ALL
    SELECT stage, 'vw_last7days_temp_trend', city_name, day, temp6 FROM facts WHERE day >= today - 7
    UNION ALL
    SELECT stage, 'vw_latest_city_snapshot', city_name, day, temp6 FROM facts
    QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY stage, city_id)
)
SELECT stage, view_name, city_name, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date, avg(temp6) / 1e6 AS mean_temp_c
FROM selected
GROUP BY ALL
