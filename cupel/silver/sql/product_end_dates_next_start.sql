SELECT
    prd_id, clean_cat_id AS cat_id, clean_prd_key AS prd_key, prd_nm, clean_prd_cost AS prd_cost,
    clean_prd_line AS prd_line, clean_prd_start_dt AS prd_start_dt,
    day_before_next_start AS prd_end_dt
FROM product_records
