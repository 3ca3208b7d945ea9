-- Votes per (constituency_id, candidate_id) of the vote events, kept when the
-- candidate resolves to a party and a constituency, with names from the candidate.
WITH ev AS ({vote_events}),
counts AS (
    SELECT constituency_id, candidate_id, count(id) AS vote_count
    FROM ev GROUP BY constituency_id, candidate_id
),
dim AS (
    SELECT DISTINCT c.id AS candidate_id, c.name AS candidate_name, p.name AS party_name,
           k.name AS constituency_name, k.state
    FROM candidates c
    JOIN constituencies k ON c.constituency_id = k.id
    JOIN parties p ON c.party_id = p.id
)
SELECT counts.constituency_id, counts.candidate_id, counts.vote_count, dim.party_name,
       dim.constituency_name, dim.candidate_name, dim.state
FROM counts JOIN dim USING (candidate_id)
