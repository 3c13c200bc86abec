WITH known AS (
    SELECT
        master_id, cluster_size, cst_create_date AS day, nullif(upper(trim(cst_key, ' ')), '') AS number,
        nullif(clean_cst_firstname, '') AS given, nullif(clean_cst_lastname, '') AS surname,
        nullif(clean_cst_marital_status, 'n/a') AS status, nullif(clean_cst_gndr, 'n/a') AS sex
    FROM customer_records JOIN customer_identity_clusters USING (cst_id)
)
SELECT
    master_id, cluster_size,
    any_value(number ORDER BY day DESC, number) AS customer_number,
    any_value(given ORDER BY day DESC, given) AS first_name,
    any_value(surname ORDER BY day DESC, surname) AS last_name,
    coalesce(any_value(status ORDER BY day DESC, status), 'n/a') AS marital_status,
    coalesce(any_value(sex ORDER BY day DESC, sex), min(nullif(gen, 'n/a')), 'n/a') AS gender,
    min(bdate) FILTER (bdate >= DATE '1924-01-01') AS birthdate,
    coalesce(min(nullif(upper(cntry), 'N/A')), 'n/a') AS country,
    min(day) AS create_date
FROM known
LEFT JOIN silver_erp_cust_az12 AS people ON upper(trim(people.cid, ' ')) = number
LEFT JOIN silver_erp_loc_a101 AS places ON upper(trim(places.cid, ' ')) = number
GROUP BY master_id, cluster_size
