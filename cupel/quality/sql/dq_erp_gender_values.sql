SELECT * EXCLUDE (column_name) FROM dq_code_values WHERE column_name = 'gen'
