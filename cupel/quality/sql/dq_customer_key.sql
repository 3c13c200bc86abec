SELECT * EXCLUDE (table_name) FROM dq_key_violations WHERE table_name = 'crm_cust_info'
