SELECT *, false AS inserted FROM dim_date
UNION ALL
SELECT *, true FROM ${build_dim_date} ANTI JOIN dim_date USING (date_key)
