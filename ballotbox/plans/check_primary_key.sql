-- Ids on two or more rows, with row and distinct-version counts.
WITH rows AS (
    SELECT 'parties' AS table_name, id, to_json(p) AS r FROM parties p
    UNION ALL SELECT 'constituencies', id, to_json(k) FROM constituencies k
    UNION ALL SELECT 'candidates', id, to_json(c) FROM candidates c
    UNION ALL SELECT 'voters', id, to_json(v) FROM voters v
)
SELECT table_name, id, count(*) AS row_count, count(DISTINCT r) AS versions
FROM rows GROUP BY table_name, id HAVING count(*) >= 2
