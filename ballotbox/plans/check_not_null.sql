-- Rows with NULL in a NOT NULL column, per table, id and column.
SELECT table_name, id, column_name, count(*) AS violating_rows FROM (
    SELECT 'parties' AS table_name, id, 'name' AS column_name FROM parties WHERE name IS NULL
    UNION ALL SELECT 'constituencies', id, 'name' FROM constituencies WHERE name IS NULL
    UNION ALL SELECT 'constituencies', id, 'state' FROM constituencies WHERE state IS NULL
    UNION ALL SELECT 'candidates', id, 'name' FROM candidates WHERE name IS NULL
    UNION ALL SELECT 'candidates', id, 'age' FROM candidates WHERE age IS NULL
    UNION ALL SELECT 'voters', id, 'name' FROM voters WHERE name IS NULL
    UNION ALL SELECT 'voters', id, 'age' FROM voters WHERE age IS NULL)
GROUP BY ALL
