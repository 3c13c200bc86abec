SELECT prd_key, clean_cat_id, count(*) AS row_count FROM product_records GROUP BY ALL
