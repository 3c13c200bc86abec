-- Every raw product version with its cleaned values, and its end date on either basis.
SELECT
    *,
    translate(prd_key[:5], '-', '_') AS clean_cat_id,
    left(prd_key[7:], length(rtrim(prd_key, ' '))) AS clean_prd_key,
    coalesce(prd_cost, 0) AS clean_prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
        'n/a'
    ) AS clean_prd_line,
    prd_start_dt::DATE AS clean_prd_start_dt,
    lead(prd_end_dt::DATE) OVER versions - 1 AS clean_prd_end_dt,
    lead(prd_start_dt::DATE) OVER versions - 1 AS day_before_next_start
FROM crm_prd_info
WINDOW versions AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
)
