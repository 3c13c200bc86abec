WITH ids (table_name, key_value) AS (
    SELECT 'crm_cust_info', cst_id FROM silver_crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id FROM silver_crm_prd_info
)
SELECT *, count(*) AS row_count FROM ids GROUP BY ALL HAVING count(key_value) <> 1
