-- Every clean line, of the full extract or a delivery, with the faults it shows by itself.
SELECT
    *,
    sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL OR sls_order_dt IS NULL
        AS incomplete,
    (sls_order_dt > least(sls_ship_dt, sls_due_dt)) IS TRUE AS date_order,
    (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price)
        IS NOT TRUE AS measures
FROM cleaned_lines
