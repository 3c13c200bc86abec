SELECT clean_cid AS cid, clean_bdate AS bdate, clean_gen AS gen FROM demographic_records
