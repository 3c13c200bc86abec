-- Every raw ERP customer with its cleaned values.
SELECT
    *,
    if(upper(cid[:3]) = 'NAS', left(cid[4:], length(rtrim(cid, ' '))), cid) AS clean_cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS clean_bdate,
    coalesce(
        MAP {'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS clean_gen
FROM erp_cust_az12
