-- The facts that have both dimension rows.
SELECT *, year * 12 + month AS month_no
FROM ${finite_facts} JOIN dim_city USING (city_id) JOIN dim_date USING (date_key)
