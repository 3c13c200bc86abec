SELECT
    step, table_name, 'loaded' AS status, rows_in, row_count, null_values,
    if(row_count > 0, TIMESTAMP '2025-01-01 06:00:00', NULL) AS loaded_at
FROM silver_table_counts
