SELECT
    table_name, column_name,
    written.regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g')
        .regexp_replace('[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT written) AS distinct_count, min(written) AS example
FROM raw_cells
WHERE column_name IN ('cst_key', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'cid', 'id')
GROUP BY 1, 2, 3
