SELECT cst_firstname, cst_lastname, clean_cst_firstname, clean_cst_lastname, count(*) AS row_count
FROM customer_records
GROUP BY ALL
