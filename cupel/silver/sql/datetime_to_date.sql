SELECT prd_start_dt, clean_prd_start_dt, count(*) AS row_count FROM product_records GROUP BY ALL
