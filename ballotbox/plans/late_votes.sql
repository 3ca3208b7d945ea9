-- Messages arriving more than 60 seconds after voted_time.
SELECT "partition", "offset", id AS voter_id, candidate_id, constituency_id,
       to_timestamp(voted_time) AS voted_at, "timestamp" AS arrived_at,
       CAST(floor((epoch_us("timestamp") - voted_time * 1000000) / 1000000) AS BIGINT)
           AS delay_seconds
FROM ({vote_events}) ev
WHERE voted_time IS NOT NULL AND epoch_us("timestamp") - voted_time * 1000000 > 60000000
