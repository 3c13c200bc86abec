SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date FROM silver_crm_cust_info
