WITH names (layer, column_name, record_id, name_text) AS (
    SELECT 'bronze', 'cst_firstname', cst_id, cst_firstname FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'cst_lastname', cst_id, cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'prd_nm', prd_id, prd_nm FROM crm_prd_info
    UNION ALL SELECT 'silver', 'cst_firstname', cst_id, cst_firstname FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'cst_lastname', cst_id, cst_lastname FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'prd_nm', prd_id, prd_nm FROM silver_crm_prd_info
)
SELECT *, regexp_matches(name_text, '^ +[^ ]') AS has_leading, name_text LIKE '% ' AS has_trailing
FROM names
WHERE has_leading OR has_trailing
