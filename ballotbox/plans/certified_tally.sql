-- Votes per candidate, each voter's first vote for a candidate of their own constituency.
WITH first_votes AS (
    SELECT ev.candidate_id FROM ({vote_events}) ev
    WHERE voted_time IS NOT NULL AND EXISTS (
        SELECT 1 FROM candidates c JOIN voters v ON v.constituency_id = c.constituency_id
        WHERE c.id = ev.candidate_id AND v.id = ev.id)
    QUALIFY row_number() OVER (
        PARTITION BY ev.id ORDER BY voted_time, "timestamp", "partition", "offset") = 1
)
SELECT c.id, c.constituency_id, c.name, c.party_id, count(*)
FROM first_votes JOIN (SELECT DISTINCT id, constituency_id, name, party_id FROM candidates) c
    ON c.id = first_votes.candidate_id
GROUP BY ALL
