SELECT * FROM silver_erp_px_cat_g1v2
WHERE list_bool_or([regexp_matches(label, '^ +[^ ]') FOR label IN [cat, subcat, maintenance]])
