SELECT bdate, clean_bdate, count(*) AS row_count FROM demographic_records GROUP BY ALL
