-- Every raw order line with its cleaned values. Lines of the full extract have no delivery date.
WITH lines AS (
    SELECT * FROM crm_sales_delta UNION ALL BY NAME SELECT * FROM crm_sales_details
)
SELECT
    *,
    CASE WHEN COLUMNS('^sls_.*_dt$') BETWEEN 10000000 AND 99999999
        THEN try_strptime(COLUMNS('^sls_.*_dt$')::VARCHAR, '%Y%m%d')::DATE
    END AS 'clean_\0',
    sls_quantity * abs(sls_price::BIGINT) AS expected,
    try_cast(if(expected IS NULL AND sls_sales > 0, sls_sales, expected) AS INTEGER) AS clean_sls_sales,
    if(sls_price > 0, sls_price, try_cast(clean_sls_sales::BIGINT // nullif(sls_quantity, 0) AS INTEGER))
        AS clean_sls_price
FROM lines
