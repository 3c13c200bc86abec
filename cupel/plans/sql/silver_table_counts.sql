-- The raw rows, clean rows and clean nulls of each table, in load order.
WITH steps (step, table_name, rows_in) AS (
    SELECT 1, 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 2, 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 3, 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 4, 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 5, 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 6, 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
), clean (step, cells) AS (
    SELECT 1, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_crm_cust_info
    UNION ALL SELECT 2, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_crm_prd_info
    UNION ALL SELECT 3, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_crm_sales_details
    UNION ALL SELECT 4, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_erp_cust_az12
    UNION ALL SELECT 5, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_erp_loc_a101
    UNION ALL SELECT 6, [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_erp_px_cat_g1v2
)
SELECT
    step, table_name, rows_in, count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values
FROM steps LEFT JOIN clean USING (step)
GROUP BY ALL
