-- Lists every covered day of every version, which the job avoids.
WITH dated AS (
    SELECT * FROM silver_crm_prd_info WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
), days AS (
    SELECT
        prd_key,
        prd_start_dt + unnest(range(least(prd_end_dt, DATE '2025-01-01') - prd_start_dt + 1))::INTEGER
            AS covered_day
    FROM dated
), cover AS (
    SELECT prd_key, count(*) AS covered, count(*) FILTER (layers > 1) AS doubled
    FROM (SELECT *, count(*) AS layers FROM days GROUP BY ALL)
    GROUP BY prd_key
), products AS (
    SELECT
        prd_key, count(*) AS versions, count(*) - count(prd_end_dt) AS open_versions,
        greatest(DATE '2025-01-01' - min(prd_start_dt) + 1, 0) AS all_days
    FROM dated
    GROUP BY prd_key
)
SELECT
    prd_key, versions, open_versions, all_days - coalesce(covered, 0) AS gap_days,
    coalesce(doubled, 0) AS overlap_days
FROM products LEFT JOIN cover USING (prd_key)
WHERE gap_days > 0 OR overlap_days > 0 OR open_versions > 1
