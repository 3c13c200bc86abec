WITH violations (check_no, table_name, row_count) AS (
    SELECT 1, 'crm_cust_info', count(*) FROM dq_customer_key
    UNION ALL SELECT 2, 'crm_cust_info', count(*) FROM dq_name_spaces
        WHERE layer = 'silver' AND has_leading AND column_name = 'cst_firstname'
    UNION ALL SELECT 3, 'crm_cust_info', count(*) FROM dq_name_spaces
        WHERE layer = 'silver' AND has_leading AND column_name = 'cst_lastname'
    UNION ALL SELECT 6, 'crm_prd_info', count(*) FROM dq_product_key
    UNION ALL SELECT 7, 'crm_prd_info', count(*) FROM dq_product_name_spaces
    UNION ALL SELECT 8, 'crm_prd_info', count(*) FROM dq_product_cost
    UNION ALL SELECT 10, 'crm_prd_info', count(*) FROM dq_product_date_order
    UNION ALL SELECT 11, 'crm_sales_details', count(*) FROM dq_sales_date_order
    UNION ALL SELECT 12, 'crm_sales_details', count(*) FROM dq_sales_consistency
    UNION ALL SELECT 13, 'erp_cust_az12', count(*) FROM dq_birthdate_range
    UNION ALL SELECT 16, 'erp_px_cat_g1v2', count(*) FROM dq_category_spaces
), lists (check_no, table_name, row_count, passed) AS (
    SELECT 4, 'crm_cust_info', count(*), bool_and(allowed) IS NOT FALSE FROM dq_gender_values
    UNION ALL
    SELECT 5, 'crm_cust_info', count(*), bool_and(allowed) IS NOT FALSE FROM dq_marital_values
    UNION ALL
    SELECT 9, 'crm_prd_info', count(*), bool_and(allowed) IS NOT FALSE FROM dq_product_line_values
    UNION ALL
    SELECT 14, 'erp_cust_az12', count(*), bool_and(allowed) IS NOT FALSE FROM dq_erp_gender_values
    UNION ALL SELECT 15, 'erp_loc_a101', count(*), NULL FROM dq_country_values
    UNION ALL SELECT 17, 'erp_px_cat_g1v2', count(*), NULL FROM dq_maintenance_values
)
SELECT check_no, table_name, 'violations' AS kind, row_count, row_count = 0 AS passed FROM violations
UNION ALL SELECT check_no, table_name, 'values', row_count, passed FROM lists
