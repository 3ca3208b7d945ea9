-- Votes for a known candidate cast in a constituency other than the candidate's.
WITH ev AS (SELECT * FROM ({vote_events}) e),
cand AS (SELECT DISTINCT id, constituency_id FROM candidates)
SELECT ev."partition", ev."offset", ev.id AS voter_id, ev.constituency_id AS vote_constituency_id,
       ev.candidate_id, cand.constituency_id AS candidate_constituency_id
FROM ev JOIN cand ON ev.candidate_id = cand.id
WHERE ev.constituency_id IS NULL OR cand.constituency_id IS NULL
   OR ev.constituency_id <> cand.constituency_id
