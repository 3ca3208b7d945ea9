-- Candidates whose party and constituency resolve, with display names.
SELECT DISTINCT c.id AS candidate_id, c.name AS candidate_name, c.gender, c.age, c.photo_url,
       p.name AS party_name, k.name AS constituency_name, k.state
FROM candidates c
JOIN constituencies k ON c.constituency_id = k.id
JOIN parties p ON c.party_id = p.id
