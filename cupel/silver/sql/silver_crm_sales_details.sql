SELECT * EXCLUDE (delivery_date, change_id) FROM cleaned_lines WHERE delivery_date IS NULL
