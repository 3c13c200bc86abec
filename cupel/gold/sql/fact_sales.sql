SELECT
    order_lines.*, coalesce(country, 'n/a') AS country, coalesce(category, 'n/a') AS category,
    coalesce(product_line, 'n/a') AS product_line
FROM order_lines
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_key)
