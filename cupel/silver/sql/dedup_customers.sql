SELECT COLUMNS('^cst_') FROM customer_records WHERE from_first = 1
