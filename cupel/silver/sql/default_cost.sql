SELECT prd_cost, clean_prd_cost, count(*) AS row_count FROM product_records GROUP BY ALL
