-- References that do not resolve.
WITH ev AS (SELECT * FROM ({vote_events}) e WHERE is_object),
refs AS (
    SELECT 'candidates' AS table_name, id, 'party_id' AS column_name, party_id AS v
    FROM candidates WHERE party_id IS NOT NULL AND party_id NOT IN (SELECT id FROM parties)
    UNION ALL
    SELECT 'candidates', id, 'constituency_id', constituency_id FROM candidates
    WHERE constituency_id IS NOT NULL AND constituency_id NOT IN (SELECT id FROM constituencies)
    UNION ALL
    SELECT 'voters', id, 'constituency_id', constituency_id FROM voters
    WHERE constituency_id IS NOT NULL AND constituency_id NOT IN (SELECT id FROM constituencies)
    UNION ALL
    SELECT 'votes', id, 'voter_id', id FROM ev
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM voters)
    UNION ALL
    SELECT 'votes', id, 'candidate_id', candidate_id FROM ev
    WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT id FROM candidates)
)
SELECT table_name, id, column_name, v AS missing_value, count(*) AS violating_rows
FROM refs GROUP BY ALL
