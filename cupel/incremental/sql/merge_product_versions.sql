WITH merged AS (
    (
        SELECT DISTINCT ON (prd_id) COLUMNS('^prd_') FROM crm_prd_delta
        WHERE prd_id IS NOT NULL
        ORDER BY delivery_date DESC, change_id DESC
    )
    UNION ALL SELECT * FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
)
SELECT
    prd_id, translate(prd_key[:5], '-', '_') AS cat_id,
    left(prd_key[7:], length(rtrim(prd_key, ' '))) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    prd_start_dt::DATE AS prd_start_dt,
    lead(raw.prd_end_dt::DATE) OVER (
        PARTITION BY raw.prd_key
        ORDER BY raw.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
            raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST, raw.prd_end_dt NULLS FIRST
    ) - 1 AS prd_end_dt
FROM merged AS raw
