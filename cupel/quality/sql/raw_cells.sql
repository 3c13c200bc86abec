-- Every value of the six raw tables as text, with the name of its type.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM crm_cust_info
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM crm_prd_info
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM crm_sales_details
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM erp_cust_az12
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM erp_loc_a101
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (
        SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM erp_px_cat_g1v2
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, cell[1] AS written, cell[2] AS kind FROM cells
