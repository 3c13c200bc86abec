WITH codes (column_name, code_value, labels) AS (
    SELECT 'cst_gndr', cst_gndr, ['Male', 'Female'] FROM silver_crm_cust_info
    UNION ALL
    SELECT 'cst_marital_status', cst_marital_status, ['Single', 'Married'] FROM silver_crm_cust_info
    UNION ALL
    SELECT 'prd_line', prd_line, ['Mountain', 'Road', 'Other Sales', 'Touring'] FROM silver_crm_prd_info
    UNION ALL
    SELECT 'gen', gen, ['Male', 'Female'] FROM silver_erp_cust_az12
)
SELECT
    column_name, code_value, count(*) AS row_count,
    code_value = 'n/a' OR list_contains(labels, code_value) AS allowed
FROM codes
GROUP BY ALL
