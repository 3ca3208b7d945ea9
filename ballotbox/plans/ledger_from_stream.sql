-- Earliest voting time per registered (voter, candidate) pair.
SELECT id AS voter_id, candidate_id, min(voted_time) AS voting_time
FROM ({vote_events}) ev
WHERE voted_time IS NOT NULL AND id IN (SELECT id FROM voters)
  AND candidate_id IN (SELECT id FROM candidates)
GROUP BY ALL
