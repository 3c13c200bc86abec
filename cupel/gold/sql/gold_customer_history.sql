WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date)
        cst_id, cst_create_date AS valid_from,
        {
            cst_key: cst_key, cst_firstname: clean_cst_firstname, cst_lastname: clean_cst_lastname,
            cst_marital_status: clean_cst_marital_status, cst_gndr: clean_cst_gndr
        } AS details
    FROM customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    ORDER BY tie
), openers AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY cst_id ORDER BY valid_from)
)
SELECT
    cst_id, (row_number() OVER timeline)::INTEGER AS version_no, details.*, valid_from,
    lead(valid_from) OVER timeline - 1 AS valid_to
FROM openers
WINDOW timeline AS (PARTITION BY cst_id ORDER BY valid_from)
