WITH dates AS (
    SELECT
        unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS raw_date,
        unnest([clean_sls_order_dt, clean_sls_ship_dt, clean_sls_due_dt]) AS clean_date
    FROM sales_records
    WHERE delivery_date IS NULL
)
SELECT *, count(*) AS row_count FROM dates GROUP BY ALL
