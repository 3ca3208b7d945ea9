-- Registrants and votes added by state, and how roll and ledger grow.
WITH phases AS (
    SELECT state, row_number() OVER (ORDER BY state NULLS FIRST) AS phase
    FROM (SELECT DISTINCT state FROM constituencies)),
places AS (
    SELECT c.id, min(p.phase) AS phase
    FROM constituencies c JOIN phases p ON c.state IS NOT DISTINCT FROM p.state GROUP BY c.id),
added AS (
    SELECT places.phase, count(*) AS registered, count(r.constituency_id) AS votes
    FROM ({registrant_intake}) v JOIN places ON places.id = v.constituency_id
    LEFT JOIN ({candidate_roster}) r ON r.constituency_id = v.constituency_id
    GROUP BY places.phase)
SELECT phase, state, coalesce(registered, 0), coalesce(votes, 0),
       coalesce(sum(registered) OVER (ORDER BY phase), 0), coalesce(sum(votes) OVER (ORDER BY phase), 0)
FROM phases LEFT JOIN added USING (phase)
