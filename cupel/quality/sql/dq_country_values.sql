SELECT * EXCLUDE (column_name) FROM dq_open_value_lists WHERE column_name = 'cntry'
