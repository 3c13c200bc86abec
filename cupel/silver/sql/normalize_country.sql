SELECT cntry, clean_cntry, count(*) AS row_count FROM location_records GROUP BY ALL
