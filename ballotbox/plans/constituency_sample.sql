-- 100 distinct constituencies with the smallest h('constituency:' + id), ties by id.
SELECT id, name, state FROM (SELECT DISTINCT * FROM constituencies)
ORDER BY CAST(('0x' || substr(md5('constituency:' || id), 1, 8)) AS BIGINT), id
LIMIT 100
