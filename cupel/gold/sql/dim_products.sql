WITH newest AS (
    SELECT DISTINCT ON (prd_key) * FROM silver_crm_prd_info
    WHERE prd_key <> ''
    ORDER BY prd_start_dt DESC, prd_id DESC, cat_id DESC, prd_nm DESC, prd_cost DESC, prd_line DESC
), meanings AS (
    SELECT DISTINCT ON (id) * FROM erp_px_cat_g1v2 ORDER BY cat DESC, subcat DESC, maintenance DESC
)
SELECT
    prd_key AS product_key, prd_id AS product_id, prd_nm AS product_name, cat_id AS category_id,
    coalesce(nullif(trim(cat, ' '), ''), 'n/a') AS category,
    coalesce(nullif(trim(subcat, ' '), ''), 'n/a') AS subcategory,
    coalesce(nullif(trim(maintenance, ' '), ''), 'n/a') AS maintenance,
    prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
FROM newest LEFT JOIN meanings ON cat_id = id
