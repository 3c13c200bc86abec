-- Every clean line with the list of all that speaks against it.
SELECT
    *,
    list_where(
        ['incomplete', 'date_order', 'measures', 'unknown_customer', 'unknown_product'],
        [
            incomplete,
            date_order,
            measures,
            sls_cust_id IS NOT NULL
                AND NOT EXISTS (SELECT * FROM silver_crm_cust_info WHERE cst_id = sls_cust_id),
            sls_prd_key IS NOT NULL
                AND NOT EXISTS (SELECT * FROM silver_crm_prd_info WHERE prd_key = sls_prd_key)
        ]
    ) AS faults
FROM checked_lines
