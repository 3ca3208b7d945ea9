-- Decoded tally changelog: one row per message (copies kept) with its JSON fields;
-- vote_count NULL unless it holds a JSON integer.
WITH msg AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS s FROM tally_messages
), obj AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(s) AND try(json_type(s)) = 'OBJECT' THEN s END AS j
    FROM msg
)
SELECT "partition", "offset", "timestamp", j IS NOT NULL AS is_object,
       json_extract_string(j, '$.constituency_id') AS constituency_id,
       json_extract_string(j, '$.candidate_id') AS candidate_id,
       CASE WHEN json_type(j, '$.vote_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(j, '$.vote_count') AS BIGINT) END AS vote_count,
       json_extract_string(j, '$.party_name') AS party_name,
       json_extract_string(j, '$.constituency_name') AS constituency_name,
       json_extract_string(j, '$.candidate_name') AS candidate_name,
       json_extract_string(j, '$.state') AS state
FROM obj
