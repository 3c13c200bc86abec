SELECT
    cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
    cst_lastname AS last_name, cst_marital_status AS marital_status,
    coalesce(
        nullif(cst_gndr, 'n/a'),
        (SELECT min(gen) FROM silver_erp_cust_az12 WHERE cid = cst_key AND gen <> 'n/a'),
        'n/a'
    ) AS gender,
    (SELECT min(bdate) FROM silver_erp_cust_az12 WHERE cid = cst_key) AS birthdate,
    coalesce(
        (SELECT min(upper(cntry)) FROM silver_erp_loc_a101 WHERE cid = cst_key AND upper(cntry) <> 'N/A'),
        'n/a'
    ) AS country,
    cst_create_date AS create_date
FROM silver_crm_cust_info
WHERE cst_id IS NOT NULL
