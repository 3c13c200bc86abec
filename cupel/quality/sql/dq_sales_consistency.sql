SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM checked_lines
WHERE delivery_date IS NULL AND measures
