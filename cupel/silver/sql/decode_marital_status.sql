SELECT cst_marital_status, clean_cst_marital_status, count(*) AS row_count
FROM customer_records
GROUP BY ALL
