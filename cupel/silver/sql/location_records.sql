-- Every raw location with its cleaned values.
SELECT
    *,
    translate(trim(cid, ' '), '-', '') AS clean_cid,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS clean_cntry
FROM erp_loc_a101
