-- Voters with two or more distinct messages.
SELECT id AS voter_id, count(*) AS messages, count(DISTINCT candidate_id) AS candidates,
       min(voted_time) AS first_voted, max(voted_time) AS last_voted
FROM ({vote_events}) ev WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
