SELECT
    feed, file_id,
    bool_or(
        line_no = 1 AND string_split(header, ',') = [
            lower(trim(name, ' '))
            FOR name IN string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',')
        ]
    ) IS TRUE AS header_ok,
    count(*) FILTER (is_data) AS data_lines,
    count(reason) AS rejected_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_rejected
FROM screened_lines
GROUP BY feed, file_id
