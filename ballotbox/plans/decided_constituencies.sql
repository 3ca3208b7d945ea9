-- Whether the leader of a constituency at 12:30 UTC can still be overtaken.
WITH counted AS (
    SELECT ev.id, ev.candidate_id FROM ({vote_events}) ev
    WHERE voted_time <= 1794918600 AND EXISTS (
        SELECT 1 FROM candidates c JOIN voters v ON v.constituency_id = c.constituency_id
        WHERE c.id = ev.candidate_id AND v.id = ev.id)
    QUALIFY row_number() OVER (
        PARTITION BY ev.id ORDER BY voted_time, "timestamp", "partition", "offset") = 1),
standing AS (
    SELECT c.constituency_id, c.id, (SELECT count(*) FROM counted WHERE candidate_id = c.id) AS votes
    FROM (SELECT DISTINCT id, constituency_id FROM candidates WHERE constituency_id IS NOT NULL) c),
leaders AS (
    SELECT constituency_id, id AS leader_id, votes AS leader_votes,
           lead(votes) OVER places AS runner_up_votes, row_number() OVER places AS place
    FROM standing WINDOW places AS (PARTITION BY constituency_id ORDER BY votes DESC, id)),
outstanding AS (
    SELECT constituency_id, count(DISTINCT id) AS voters FROM voters
    WHERE id NOT IN (SELECT id FROM counted) GROUP BY constituency_id)
SELECT constituency_id, leader_id, leader_votes, runner_up_votes, coalesce(voters, 0),
       runner_up_votes IS NULL OR leader_votes - runner_up_votes > coalesce(voters, 0)
FROM leaders LEFT JOIN outstanding USING (constituency_id)
WHERE place = 1 AND leader_votes > 0
