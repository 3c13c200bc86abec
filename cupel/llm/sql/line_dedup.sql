WITH text_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
line_tokens AS (
    SELECT
        doc_id, line_no, len(parts) AS size, parts[1:2] AS head,
        unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(line, '[0-9]+', '<*>', 'g'), '[^\x20\x09-\x0D]+'
        ) AS parts
        FROM text_lines
    )
),
supported AS (
    SELECT *, count(*) OVER (PARTITION BY size, head, place, token) AS support FROM line_tokens
),
weakest AS (
    SELECT doc_id, line_no, support AS needed
    FROM supported
    QUALIFY row_number() OVER (PARTITION BY doc_id, line_no ORDER BY support DESC)
        = (size * 70 + 99) // 100
),
templates AS (
    SELECT doc_id, line_no,
        string_agg(if(support >= needed, token, '<*>'), ' ' ORDER BY place) AS template
    FROM supported JOIN weakest USING (doc_id, line_no)
    GROUP BY doc_id, line_no
),
recurring AS (
    SELECT * FROM templates QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY template) >= 5
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(template) AS n_dropped,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (template IS NULL), '') AS text
FROM text_lines LEFT JOIN recurring USING (doc_id, line_no)
GROUP BY doc_id
