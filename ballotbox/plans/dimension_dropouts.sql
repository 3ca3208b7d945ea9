-- Candidates the dimension leaves out, with the first reason.
SELECT candidate_id, party_id, constituency_id, reason FROM (
    SELECT DISTINCT c.id AS candidate_id, c.party_id, c.constituency_id,
        CASE WHEN c.party_id IS NULL THEN 'no_party'
             WHEN NOT EXISTS (SELECT 1 FROM parties p WHERE p.id = c.party_id) THEN 'unknown_party'
             WHEN c.constituency_id IS NULL THEN 'no_constituency'
             WHEN NOT EXISTS (SELECT 1 FROM constituencies k WHERE k.id = c.constituency_id)
                 THEN 'unknown_constituency'
        END AS reason
    FROM candidates c)
WHERE reason IS NOT NULL
