SELECT DISTINCT date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       weekofyear(full_date)::INT AS week, isodow(full_date)::INT AS day_of_week,
       dayname(full_date) AS day_name, (isodow(full_date) > 5)::INT AS is_weekend
FROM ${parsed_staged}
WHERE full_date IS NOT NULL
