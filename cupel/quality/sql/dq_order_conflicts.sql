SELECT
    sls_ord_num, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customers,
    count(DISTINCT sls_order_dt) AS order_dates, count(*) - count(DISTINCT line) AS repeated_lines
FROM silver_crm_sales_details AS line
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING customers > 1 OR order_dates > 1 OR repeated_lines > 0
