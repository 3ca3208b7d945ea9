-- Votes polled per constituency_id as sent, NULL its own group.
SELECT constituency_id, count(id) AS votes_polled
FROM ({vote_events}) ev GROUP BY constituency_id
