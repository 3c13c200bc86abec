-- Every raw customer record with its cleaned values and its place among the records of its id.
SELECT
    *,
    trim(cst_firstname, ' ') AS clean_cst_firstname,
    trim(cst_lastname, ' ') AS clean_cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS clean_cst_marital_status,
    coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr, ' '))], 'n/a') AS clean_cst_gndr,
    row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST, tie) AS from_first,
    row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, tie) AS from_last
FROM (
    SELECT
        *,
        row_number() OVER (
            ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
        ) AS tie
    FROM crm_cust_info
)
