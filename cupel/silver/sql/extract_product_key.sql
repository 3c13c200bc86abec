SELECT prd_key, clean_prd_key, count(*) AS row_count FROM product_records GROUP BY ALL
