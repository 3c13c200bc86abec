SELECT clean_cid AS cid, clean_cntry AS cntry FROM location_records
