-- Text values breaking the length limits.
WITH cols AS (
    SELECT 'parties' AS t, id, 'id' AS c, id AS v, 255 AS lim, false AS exact FROM parties
    UNION ALL SELECT 'parties', id, 'name', name, 255, false FROM parties
    UNION ALL SELECT 'constituencies', id, 'id', id, 255, false FROM constituencies
    UNION ALL SELECT 'constituencies', id, 'name', name, 255, false FROM constituencies
    UNION ALL SELECT 'constituencies', id, 'state', state, 255, false FROM constituencies
    UNION ALL SELECT 'candidates', id, 'id', id, 255, false FROM candidates
    UNION ALL SELECT 'candidates', id, 'name', name, 255, false FROM candidates
    UNION ALL SELECT 'candidates', id, 'gender', gender, 10, false FROM candidates
    UNION ALL SELECT 'candidates', id, 'photo_url', photo_url, 255, false FROM candidates
    UNION ALL SELECT 'candidates', id, 'party_id', party_id, 255, false FROM candidates
    UNION ALL SELECT 'candidates', id, 'constituency_id', constituency_id, 255, false FROM candidates
    UNION ALL SELECT 'voters', id, 'id', id, 255, false FROM voters
    UNION ALL SELECT 'voters', id, 'name', name, 255, false FROM voters
    UNION ALL SELECT 'voters', id, 'gender', gender, 10, false FROM voters
    UNION ALL SELECT 'voters', id, 'city', city, 255, false FROM voters
    UNION ALL SELECT 'voters', id, 'state', state, 255, false FROM voters
    UNION ALL SELECT 'voters', id, 'pincode', pincode, 10, false FROM voters
    UNION ALL SELECT 'voters', id, 'phone_number', phone_number, 10, true FROM voters
    UNION ALL SELECT 'voters', id, 'constituency_id', constituency_id, 255, false FROM voters
)
SELECT t AS table_name, id, c AS column_name, CAST(length(v) AS INTEGER) AS length,
       count(*) AS violating_rows
FROM cols
WHERE v IS NOT NULL AND ((exact AND length(v) <> lim) OR (NOT exact AND length(v) > lim))
GROUP BY ALL
