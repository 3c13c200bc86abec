SELECT * EXCLUDE (clean_sls_price) FROM reconcile_measures
