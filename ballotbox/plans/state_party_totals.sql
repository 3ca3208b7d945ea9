-- Votes, candidates with votes and seats led per (state, party).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY constituency_id
                                 ORDER BY vote_count DESC, candidate_id) AS rn
    FROM ({current_tally}) t
)
SELECT state, party_name, CAST(sum(vote_count) AS BIGINT) AS total_votes,
       count(*) AS candidates_with_votes, count(*) FILTER (WHERE rn = 1) AS seats_led
FROM r GROUP BY state, party_name
