WITH winners AS (
    SELECT DISTINCT ON (cst_id)
        cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
        cst_create_date
    FROM crm_cust_delta
    WHERE cst_id IS NOT NULL
    ORDER BY delivery_date DESC, change_id DESC
), altered AS (
    SELECT * FROM winners EXCEPT SELECT * FROM silver_crm_cust_info
)
SELECT *, 'unchanged' AS outcome FROM silver_crm_cust_info ANTI JOIN altered USING (cst_id)
UNION ALL SELECT *, 'updated' FROM altered SEMI JOIN silver_crm_cust_info USING (cst_id)
UNION ALL SELECT *, 'inserted' FROM altered ANTI JOIN silver_crm_cust_info USING (cst_id)
