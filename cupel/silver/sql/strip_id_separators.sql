SELECT cid, clean_cid, count(*) AS row_count FROM location_records GROUP BY ALL
