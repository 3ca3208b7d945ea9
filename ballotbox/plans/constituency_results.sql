-- Drill-down for the state Orvanda, positions from 0.
SELECT CAST(row_number() OVER (ORDER BY vote_count DESC, candidate_id) - 1 AS INTEGER) AS position,
       constituency_id, constituency_name, candidate_id, candidate_name, party_name, vote_count
FROM ({current_tally}) t WHERE state = 'Orvanda'
