WITH compared (table_name, column_name, raw, clean) AS (
    SELECT
        'crm_cust_info',
        unnest(['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']),
        unnest([cst_firstname, cst_lastname, cst_marital_status, cst_gndr]),
        unnest([clean_cst_firstname, clean_cst_lastname, clean_cst_marital_status, clean_cst_gndr])
    FROM customer_records
    WHERE from_first = 1
    UNION ALL SELECT
        'crm_prd_info',
        unnest(['prd_cost', 'prd_line', 'prd_end_dt']),
        unnest([prd_cost::VARCHAR, prd_line, prd_end_dt::DATE::VARCHAR]),
        unnest([clean_prd_cost::VARCHAR, clean_prd_line, clean_prd_end_dt::VARCHAR])
    FROM product_records
    UNION ALL SELECT
        'crm_sales_details',
        unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price']),
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_price]::VARCHAR[]),
        unnest(
            [strftime(d, '%Y%m%d') FOR d IN [clean_sls_order_dt, clean_sls_ship_dt, clean_sls_due_dt]]
            || [clean_sls_sales, clean_sls_price]::VARCHAR[]
        )
    FROM sales_records
    WHERE delivery_date IS NULL
    UNION ALL SELECT
        'erp_cust_az12', unnest(['cid', 'bdate', 'gen']), unnest([cid, bdate::VARCHAR, gen]),
        unnest([clean_cid, clean_bdate::VARCHAR, clean_gen])
    FROM demographic_records
    UNION ALL SELECT
        'erp_loc_a101', unnest(['cid', 'cntry']), unnest([cid, cntry]), unnest([clean_cid, clean_cntry])
    FROM location_records
)
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (raw IS DISTINCT FROM clean) AS changed,
    count(*) FILTER (raw IS NOT NULL AND clean IS NULL) AS nulled,
    count(*) FILTER (raw IS NULL AND clean IS NOT NULL) AS filled,
    count(*) FILTER (clean = 'n/a') AS na_values
FROM compared
GROUP BY ALL
