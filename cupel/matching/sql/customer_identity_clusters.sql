WITH RECURSIVE holders AS (
    SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), reached (cst_id, other) AS (
    SELECT cst_id, cst_id FROM holders
    UNION
    SELECT reached.cst_id, far.cst_id
    FROM reached JOIN holders AS near ON near.cst_id = other JOIN holders AS far USING (number)
)
SELECT cst_id, min(other) AS master_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY cst_id
