-- Votes and share of each party per gender and ten-year age band of the voters.
WITH dim AS ({candidate_dimension}), g AS (
    SELECT ev.gender, CAST(floor(ev.age / 10) * 10 AS INTEGER) AS age_band, dim.party_name, count(*) AS votes
    FROM ({vote_events}) ev JOIN dim USING (candidate_id) WHERE ev.id IS NOT NULL GROUP BY ALL
), s AS (SELECT *, CAST(sum(votes) OVER (PARTITION BY gender, age_band) AS BIGINT) AS grand FROM g)
SELECT gender, age_band, party_name, votes,
       CAST((2000 * votes + grand) // (2 * grand) AS DOUBLE) / 10 AS share_pct
FROM s
