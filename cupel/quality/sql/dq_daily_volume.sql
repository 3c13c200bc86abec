WITH days AS (
    SELECT DATE '2020-01-01' + range::INTEGER AS order_date FROM range(1827)
), compared AS (
    SELECT
        order_date, count(sls_order_dt) AS line_count,
        median(count(sls_order_dt)) OVER (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
            AS baseline
    FROM days LEFT JOIN silver_crm_sales_details ON sls_order_dt = order_date
    GROUP BY order_date
)
SELECT
    *,
    CASE WHEN line_count < baseline / 2 THEN 'low' WHEN line_count > baseline * 2 THEN 'high' ELSE 'ok' END
        AS status
FROM compared
WHERE order_date >= DATE '2020-01-29'
