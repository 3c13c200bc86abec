SELECT prd_line, clean_prd_line, count(*) AS row_count FROM product_records GROUP BY ALL
