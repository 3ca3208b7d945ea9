-- Untied rank of every tally row within its constituency.
SELECT constituency_id, candidate_id,
       row_number() OVER (PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id)
           AS rank,
       candidate_name, party_name, vote_count
FROM ({current_tally}) t
