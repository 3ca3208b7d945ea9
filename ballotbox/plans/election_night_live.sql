-- Party results of the votes themselves: the live count and its results end equal to them.
WITH t AS (SELECT * FROM ({enriched_tally}) x),
lead AS (
    SELECT party_name FROM t QUALIFY row_number() OVER (
        PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) = 1),
per AS (
    SELECT party_name, CAST(sum(vote_count) AS BIGINT) AS total_votes,
           count(*) AS candidates_with_votes
    FROM t GROUP BY party_name),
seats AS (SELECT party_name, count(*) AS seats_led FROM lead GROUP BY party_name),
g AS (SELECT sum(total_votes) AS grand FROM per)
SELECT per.party_name, per.total_votes,
       CASE WHEN grand > 0 THEN CAST((2000 * per.total_votes + grand) // (2 * grand) AS DOUBLE) / 10 END
           AS share_pct,
       per.candidates_with_votes, coalesce(seats.seats_led, 0) AS seats_led
FROM per CROSS JOIN g LEFT JOIN seats USING (party_name)
