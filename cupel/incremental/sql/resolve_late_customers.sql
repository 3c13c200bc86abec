WITH arrivals AS (
    SELECT DISTINCT ON (cst_id) * FROM crm_cust_delta ORDER BY delivery_date, change_id
), held AS (
    SELECT * FROM silver_crm_sales_details ANTI JOIN silver_crm_cust_info ON sls_cust_id = cst_id
    WHERE sls_cust_id IS NOT NULL
)
SELECT
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
    if(cst_id IS NULL, 'waiting', 'released') AS status, delivery_date AS released_on,
    cst_key AS customer_number
FROM held LEFT JOIN arrivals ON sls_cust_id = cst_id
