SELECT
    cst_id, cst_key, clean_cst_firstname AS cst_firstname, clean_cst_lastname AS cst_lastname,
    clean_cst_marital_status AS cst_marital_status, clean_cst_gndr AS cst_gndr, cst_create_date
FROM customer_records
WHERE from_last = 1
