SELECT sls_sales, sls_quantity, sls_price, clean_sls_sales, clean_sls_price, count(*) AS row_count
FROM sales_records
WHERE delivery_date IS NULL
GROUP BY ALL
