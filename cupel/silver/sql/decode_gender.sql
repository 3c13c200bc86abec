SELECT cst_gndr, clean_cst_gndr, count(*) AS row_count FROM customer_records GROUP BY ALL
