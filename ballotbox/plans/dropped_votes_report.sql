-- Messages adding no vote to the enriched tally, by first reason.
WITH ev AS (SELECT * FROM ({vote_events}) e),
cand AS (SELECT DISTINCT id FROM candidates),
dim AS (SELECT DISTINCT candidate_id FROM ({candidate_dimension}) d),
r AS (
    SELECT CASE WHEN NOT is_object THEN 'malformed'
                WHEN id IS NULL THEN 'no_voter_id'
                WHEN candidate_id IS NULL OR candidate_id NOT IN (SELECT id FROM cand)
                    THEN 'unknown_candidate'
                WHEN candidate_id NOT IN (SELECT candidate_id FROM dim)
                    THEN 'unresolved_candidate'
           END AS reason
    FROM ev
)
SELECT reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY reason
