SELECT * EXCLUDE (clean_sls_sales) FROM reconcile_measures
