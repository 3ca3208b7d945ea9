-- Votes per party name.
SELECT party_name, CAST(sum(vote_count) AS BIGINT) AS total_votes
FROM ({current_tally}) t GROUP BY party_name
