-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH people AS (
    SELECT customer_id, birthdate, country, lower(first_name || ' ' || last_name) AS name
    FROM dim_customers
    WHERE birthdate >= DATE '1924-01-01' AND name IS NOT NULL
), pairs AS (
    SELECT
        a.customer_id AS customer_a, b.customer_id AS customer_b, birthdate, a.name AS x, b.name AS y,
        array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters
    FROM people AS a JOIN people AS b USING (birthdate, country)
    WHERE a.customer_id < b.customer_id
), coded AS (
    SELECT *, array_to_string([chr(n::INTEGER) FOR n IN range(1, length(letters) + 1)], '') AS codes
    FROM pairs
)
SELECT
    customer_a, customer_b, birthdate,
    levenshtein(translate(x, letters, codes), translate(y, letters, codes))::INTEGER AS distance
FROM coded
WHERE distance <= 2
