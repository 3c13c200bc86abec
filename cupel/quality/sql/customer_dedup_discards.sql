SELECT
    lost.cst_id, lost.cst_key, lost.cst_create_date, kept.cst_create_date AS kept_create_date,
    concat_ws(
        ',',
        if(lost.cst_key IS DISTINCT FROM kept.cst_key, 'cst_key', NULL),
        if(lost.clean_cst_firstname IS DISTINCT FROM kept.clean_cst_firstname, 'cst_firstname', NULL),
        if(lost.clean_cst_lastname IS DISTINCT FROM kept.clean_cst_lastname, 'cst_lastname', NULL),
        if(lost.clean_cst_marital_status <> kept.clean_cst_marital_status, 'cst_marital_status', NULL),
        if(lost.clean_cst_gndr <> kept.clean_cst_gndr, 'cst_gndr', NULL)
    ) AS differing
FROM customer_records AS lost
JOIN customer_records AS kept ON lost.cst_id IS NOT DISTINCT FROM kept.cst_id
WHERE lost.from_first > 1 AND kept.from_first = 1
