SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key AS product_key,
    count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units
FROM merge_sales_orders
GROUP BY ALL
