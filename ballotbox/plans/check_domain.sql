-- Gender values outside male, female, others.
SELECT table_name, id, value, count(*) AS violating_rows FROM (
    SELECT 'candidates' AS table_name, id, gender AS value FROM candidates
    UNION ALL SELECT 'voters', id, gender FROM voters)
WHERE value IS NOT NULL AND value NOT IN ('male', 'female', 'others')
GROUP BY ALL
