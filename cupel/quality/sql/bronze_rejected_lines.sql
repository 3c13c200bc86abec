SELECT feed, file_id, line_text, reason, bad_column FROM screened_lines WHERE reason IS NOT NULL
