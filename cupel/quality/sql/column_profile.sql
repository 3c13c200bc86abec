WITH typed AS (
    SELECT
        *, if(kind IN ('INTEGER', 'BIGINT'), try_cast(written AS BIGINT), NULL) AS number,
        if(kind = 'TIMESTAMP', written[:19], written) AS shown
    FROM raw_cells
)
SELECT
    table_name, column_name, count(*) AS row_count, count(*) - count(written) AS null_count,
    count(DISTINCT written) AS distinct_count,
    coalesce(min(number)::VARCHAR, min(shown)) AS min_value,
    coalesce(max(number)::VARCHAR, max(shown)) AS max_value,
    if(kind = 'VARCHAR', count(*) FILTER (written <> trim(written, ' ')), NULL) AS padded_count,
    if(kind = 'VARCHAR', max(length(written))::INTEGER, NULL) AS max_length
FROM typed
GROUP BY table_name, column_name, kind
