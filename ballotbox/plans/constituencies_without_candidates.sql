-- Uncontested constituencies with their distinct registered voters.
SELECT k.id, k.name, k.state,
       (SELECT count(DISTINCT v.id) FROM voters v WHERE v.constituency_id = k.id) AS registered_voters
FROM (SELECT DISTINCT * FROM constituencies) k
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.constituency_id = k.id)
