-- Every archived line of the six feeds, split into fields, with the reason for rejecting it.
WITH layouts (feed, header, kinds) AS (
    VALUES
        ('crm_cust_info',
            'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date',
            ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
        ('crm_prd_info', 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt',
            ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
        ('crm_sales_details',
            'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price',
            ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', 'cid,bdate,gen', ['text', 'date', 'text']),
        ('erp_loc_a101', 'cid,cntry', ['text', 'text']),
        ('erp_px_cat_g1v2', 'id,cat,subcat,maintenance', ['text', 'text', 'text', 'text'])
), lines AS (
    SELECT
        *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields,
        (line_no <> 1 AND trim(line_text, ' ') <> '') IS TRUE AS is_data
    FROM feed_lines JOIN layouts USING (feed)
), cells AS (
    SELECT line_id, generate_subscripts(kinds, 1) AS place, unnest(kinds) AS kind, unnest(fields) AS field
    FROM lines
    WHERE len(fields) = len(kinds)
), faults AS (
    SELECT line_id, min(place) AS place
    FROM cells
    WHERE field IS NOT NULL AND CASE kind
        WHEN 'text' THEN length(field) <= 50
        WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'date' THEN length(field) = 10 AND try_cast(field AS DATE)::VARCHAR = field
        ELSE length(field) IN (10, 19) AND field NOT LIKE '%BC%'
            AND try_cast(field AS TIMESTAMP)::VARCHAR IN (field, field || ' 00:00:00')
    END IS NOT TRUE
    GROUP BY line_id
)
SELECT
    lines.*, string_split(header, ',')[place] AS bad_column,
    CASE
        WHEN NOT is_data THEN NULL
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN kinds[place] = 'text' THEN 'too_long'
        WHEN kinds[place] IN ('int', 'bigint') THEN 'bad_integer'
        WHEN place IS NOT NULL THEN 'bad_date'
    END AS reason
FROM lines LEFT JOIN faults USING (line_id)
