-- Votes of all loaded voters, drawn from the rosters of loaded candidates and counted.
{loaded_rows},
rosters AS (SELECT constituency_id, list_sort(list(DISTINCT id)) AS ids FROM loaded_candidates
            WHERE constituency_id IS NOT NULL GROUP BY constituency_id),
cast_votes AS (
  SELECT v.constituency_id,
         r.ids[1 + CAST(('0x' || substr(md5('vote:' || v.id), 1, 8)) AS BIGINT) % len(r.ids)] AS candidate_id
  FROM loaded_voters v JOIN rosters r USING (constituency_id))
SELECT b.constituency_id, b.candidate_id, count(*) AS vote_count, p.name AS party_name,
       k.name AS constituency_name, c.name AS candidate_name, k.state
FROM cast_votes b JOIN loaded_candidates c ON c.id = b.candidate_id
JOIN loaded_parties p ON p.id = c.party_id JOIN loaded_constituencies k ON k.id = c.constituency_id
GROUP BY ALL
