SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_quantity FROM crm_sales_details
