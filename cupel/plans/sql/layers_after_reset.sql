SELECT 'bronze' AS layer, 1::BIGINT AS table_count, count(*) AS row_count FROM erp_loc_a101
UNION ALL VALUES ('silver', 0, 0), ('gold', 0, 0)
