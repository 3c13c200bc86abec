WITH labels (column_name, label) AS (
    SELECT 'cntry', cntry FROM silver_erp_loc_a101
    UNION ALL SELECT 'maintenance', maintenance FROM silver_erp_px_cat_g1v2
)
SELECT column_name, min(label) AS shown_value, count(DISTINCT label) AS spellings, count(*) AS row_count
FROM labels
GROUP BY column_name, upper(rtrim(label, ' '))
