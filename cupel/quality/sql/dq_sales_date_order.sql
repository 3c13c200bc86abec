SELECT COLUMNS('^sls_') FROM checked_lines WHERE delivery_date IS NULL AND date_order
