SELECT city_id, 'not_loaded' AS finding, city_name AS registry_value, NULL AS stored_value
FROM city_registry ANTI JOIN dim_city USING (city_id)
UNION ALL
SELECT city_id, 'retired', NULL, city_name FROM dim_city ANTI JOIN city_registry USING (city_id)
UNION ALL
SELECT * FROM (
    SELECT city_id, unnest(['city_name', 'country', 'timezone']),
           unnest([r.city_name, r.country, r.timezone]) AS configured,
           unnest([d.city_name, d.country, d.timezone]) AS kept
    FROM city_registry r JOIN dim_city d USING (city_id)
)
WHERE configured IS DISTINCT FROM kept
