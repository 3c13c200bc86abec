SELECT COLUMNS('^prd_'), clean_prd_end_dt AS version_end FROM product_records
