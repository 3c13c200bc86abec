WITH states AS (
    SELECT *, false AS is_new FROM silver_crm_sales_details
    UNION ALL SELECT * EXCLUDE (delivery_date), true FROM merge_sales_orders
), counted AS (
    SELECT
        COLUMNS('^sls_'), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM states
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END
        AS change_type
FROM counted
WHERE old_copies <> new_copies
