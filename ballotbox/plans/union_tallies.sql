-- Held rows (before the cut, three columns) appended to new rows (from the cut on).
WITH d AS (SELECT DISTINCT * FROM ({tally_messages}) t WHERE is_object)
SELECT constituency_id, candidate_id, vote_count, NULL::VARCHAR AS party_name,
       NULL::VARCHAR AS constituency_name, NULL::VARCHAR AS candidate_name, NULL::VARCHAR AS state
FROM d WHERE "timestamp" < TIMESTAMPTZ '2026-11-17 08:30:00+00'
UNION ALL
SELECT constituency_id, candidate_id, vote_count, party_name, constituency_name,
       candidate_name, state
FROM d WHERE "timestamp" >= TIMESTAMPTZ '2026-11-17 08:30:00+00'
