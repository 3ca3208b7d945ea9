-- Each distinct (voter, constituency) with the constituency's candidate ids or NULL.
WITH v AS (SELECT DISTINCT id AS voter_id, constituency_id FROM voters)
SELECT v.voter_id, v.constituency_id, r.candidate_ids
FROM v LEFT JOIN ({candidate_roster}) r ON v.constituency_id = r.constituency_id
