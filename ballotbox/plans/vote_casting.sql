-- One vote per voter: roster[1 + h('vote:' + voter_id) mod size] at 1794882600.
WITH v AS (SELECT id, min(constituency_id) AS constituency_id FROM voters
           WHERE constituency_id IS NOT NULL GROUP BY id),
r AS (SELECT * FROM ({candidate_roster}) x)
SELECT v.id AS voter_id, v.constituency_id,
       r.candidate_ids[1 + CAST(('0x' || substr(md5('vote:' || v.id), 1, 8)) AS BIGINT)
                           % len(r.candidate_ids)] AS candidate_id,
       CAST(1794882600 AS BIGINT) AS voted_time
FROM v JOIN r ON v.constituency_id = r.constituency_id
