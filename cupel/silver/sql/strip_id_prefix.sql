SELECT cid, clean_cid, count(*) AS row_count FROM demographic_records GROUP BY ALL
