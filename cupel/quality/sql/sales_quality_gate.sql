SELECT
    COLUMNS('^sls_'), count(*) AS copies, coalesce(array_to_string(faults, ','), '') AS reasons,
    len(faults) = 0 AS accepted
FROM judged_lines
WHERE delivery_date IS NULL
GROUP BY ALL
