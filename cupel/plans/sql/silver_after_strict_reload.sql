WITH unconvertible AS (
    SELECT count(*) AS bad_lines FROM sales_records
    WHERE delivery_date IS NULL AND (
        (sls_order_dt BETWEEN 10000000 AND 99999999 AND clean_sls_order_dt IS NULL)
        OR (sls_ship_dt BETWEEN 10000000 AND 99999999 AND clean_sls_ship_dt IS NULL)
        OR (sls_due_dt BETWEEN 10000000 AND 99999999 AND clean_sls_due_dt IS NULL)
        OR (expected IS NOT NULL AND clean_sls_sales IS NULL)
        OR (clean_sls_price IS NULL AND clean_sls_sales IS NOT NULL AND sls_quantity <> 0)
    )
), outcomes AS (
    SELECT
        *,
        CASE
            WHEN step < 3 OR bad_lines = 0 THEN 'loaded'
            WHEN step = 3 THEN 'failed'
            ELSE 'skipped'
        END AS status,
        if(status = 'failed', 0, row_count) AS stored_rows
    FROM silver_table_counts, unconvertible
)
SELECT
    step, table_name, status, stored_rows AS row_count,
    CASE WHEN stored_rows > 0
        THEN if(status = 'loaded', TIMESTAMP '2025-01-01 06:00:00', TIMESTAMP '2025-01-01')
    END AS loaded_at
FROM outcomes
