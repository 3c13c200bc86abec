WITH orphans (link_name, key_value) AS (
    SELECT 'sales_customer', sls_cust_id::VARCHAR
    FROM silver_crm_sales_details ANTI JOIN silver_crm_cust_info ON sls_cust_id = cst_id
    UNION ALL SELECT 'sales_product', sls_prd_key
    FROM silver_crm_sales_details ANTI JOIN silver_crm_prd_info ON sls_prd_key = prd_key
    UNION ALL SELECT 'product_category', cat_id
    FROM silver_crm_prd_info ANTI JOIN silver_erp_px_cat_g1v2 ON cat_id = id
    UNION ALL SELECT 'demographics_customer', cid
    FROM silver_erp_cust_az12 ANTI JOIN silver_crm_cust_info ON cid = cst_key
    UNION ALL SELECT 'location_customer', cid
    FROM silver_erp_loc_a101 ANTI JOIN silver_crm_cust_info ON cid = cst_key
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
