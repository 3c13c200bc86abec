SELECT
    step, table_name, if(step < 3, 1, 2) AS attempt, row_count,
    CASE WHEN row_count > 0
        THEN if(step < 3, TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01 06:00:00')
    END AS loaded_at
FROM silver_table_counts
