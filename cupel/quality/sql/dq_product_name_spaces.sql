SELECT * FROM silver_crm_prd_info WHERE regexp_matches(prd_nm, '^ +[^ ]')
