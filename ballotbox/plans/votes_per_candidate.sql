-- Raw votes per (constituency_id, candidate_id) as sent.
SELECT constituency_id, candidate_id, count(id) AS vote_count
FROM ({vote_events}) ev GROUP BY constituency_id, candidate_id
