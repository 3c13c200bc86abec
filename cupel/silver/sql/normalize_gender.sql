SELECT gen, clean_gen, count(*) AS row_count FROM demographic_records GROUP BY ALL
