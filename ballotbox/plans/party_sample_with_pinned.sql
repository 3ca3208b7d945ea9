-- The pinned parties LTP and BNF plus the three others with the smallest h('party:' + id).
SELECT id, name, true AS pinned FROM parties WHERE id IN ('LTP', 'BNF')
UNION ALL
SELECT id, name, false AS pinned FROM (
    SELECT * FROM parties WHERE id NOT IN ('LTP', 'BNF') OR id IS NULL
    ORDER BY CAST(('0x' || substr(md5('party:' || id), 1, 8)) AS BIGINT), id LIMIT 3)
