-- The clean lines of the full extract and of all deliveries.
SELECT
    sls_ord_num, sls_prd_key, sls_cust_id, clean_sls_order_dt AS sls_order_dt,
    clean_sls_ship_dt AS sls_ship_dt, clean_sls_due_dt AS sls_due_dt, clean_sls_sales AS sls_sales,
    sls_quantity, clean_sls_price AS sls_price, delivery_date, change_id
FROM sales_records
