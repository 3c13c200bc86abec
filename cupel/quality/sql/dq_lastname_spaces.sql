SELECT * FROM crm_cust_info WHERE regexp_matches(cst_lastname, '^ +[^ ]')
