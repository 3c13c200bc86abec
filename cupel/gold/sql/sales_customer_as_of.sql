SELECT
    sales.*,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM gold_customer_history known WHERE known.cst_id = sls_cust_id)
            THEN 'no_history'
        WHEN sls_order_dt IS NULL THEN 'no_date'
        WHEN version_no IS NULL THEN 'before_first_version'
        ELSE 'matched'
    END AS link_status,
    version_no, valid_from, valid_to, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
FROM silver_crm_sales_details AS sales
LEFT JOIN gold_customer_history
    ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
