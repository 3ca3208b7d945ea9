-- The current tally: per (constituency_id, candidate_id) the changelog row with the
-- highest vote_count, then latest timestamp, then highest partition and offset.
SELECT constituency_id, candidate_id, vote_count, party_name, constituency_name,
       candidate_name, state
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY constituency_id, candidate_id
        ORDER BY vote_count DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ({tally_messages}) t
    WHERE candidate_id IS NOT NULL AND vote_count IS NOT NULL
) WHERE rn = 1
