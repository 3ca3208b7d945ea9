-- Distinct candidate rows whose constituency has a registered voter.
SELECT DISTINCT * FROM candidates c
WHERE c.constituency_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM voters v WHERE v.constituency_id = c.constituency_id)
