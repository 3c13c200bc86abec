SELECT * EXCLUDE (change_id) FROM cleaned_lines
WHERE sls_ord_num IS NOT NULL OR delivery_date IS NULL
QUALIFY delivery_date IS NOT DISTINCT FROM max(delivery_date) OVER (PARTITION BY sls_ord_num)
