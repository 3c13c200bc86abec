SELECT
    cst_id, cst_key, cst_gndr AS crm_gender, min(gen) FILTER (gen <> cst_gndr) AS erp_gender,
    count(*) FILTER (gen <> cst_gndr) AS conflicting_rows,
    count(*) FILTER (gen = cst_gndr) AS agreeing_rows
FROM silver_crm_cust_info JOIN silver_erp_cust_az12 ON cst_key = cid
WHERE cst_id IS NOT NULL AND cst_gndr <> 'n/a' AND gen <> 'n/a'
GROUP BY cst_id, cst_key, cst_gndr
HAVING conflicting_rows > 0
