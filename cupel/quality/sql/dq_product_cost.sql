SELECT prd_id, prd_key, prd_cost FROM silver_crm_prd_info WHERE (prd_cost >= 0) IS NOT TRUE
