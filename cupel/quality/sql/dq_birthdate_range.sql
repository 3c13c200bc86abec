SELECT bdate, count(*) AS row_count FROM silver_erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
GROUP BY bdate
