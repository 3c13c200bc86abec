SELECT
    year(clean_sls_order_dt)::INTEGER AS order_year,
    CASE
        WHEN sls_sales IS NULL THEN 'missing'
        WHEN sls_sales <= 0 THEN 'not_positive'
        WHEN sls_sales <> expected THEN 'mismatch'
        ELSE 'none'
    END AS sales_fault,
    CASE WHEN sls_price IS NULL THEN 'missing' WHEN sls_price <= 0 THEN 'not_positive' ELSE 'none' END
        AS price_fault,
    count(*) AS line_count,
    sum(coalesce(sls_sales, 0))::BIGINT AS raw_revenue,
    sum(coalesce(clean_sls_sales, 0))::BIGINT AS clean_revenue,
    count(*) - count(*) FILTER (
        least(clean_sls_sales, sls_quantity, clean_sls_price) > 0
        AND clean_sls_sales = sls_quantity::BIGINT * clean_sls_price
    ) AS still_wrong
FROM sales_records
WHERE delivery_date IS NULL
GROUP BY 1, 2, 3
