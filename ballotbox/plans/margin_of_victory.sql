-- Leader, runner-up and margin per constituency.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY constituency_id
                                 ORDER BY vote_count DESC, candidate_id) AS rn
    FROM ({current_tally}) t
)
SELECT a.constituency_id, a.constituency_name, a.candidate_id AS leader_id,
       a.party_name AS leader_party, a.vote_count AS leader_votes,
       b.candidate_id AS runner_up_id, b.party_name AS runner_up_party,
       b.vote_count AS runner_up_votes, a.vote_count - coalesce(b.vote_count, 0) AS margin
FROM r a LEFT JOIN r b
  ON b.rn = 2 AND a.constituency_id IS NOT DISTINCT FROM b.constituency_id
WHERE a.rn = 1
