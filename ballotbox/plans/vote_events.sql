-- Vote events: one row per distinct (partition, offset) of vote_messages with the
-- fields of its JSON value; NULL everywhere when the value is not a JSON object,
-- and integer fields NULL unless they hold a JSON integer.
WITH msg AS (
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s
    FROM vote_messages
), obj AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(s) AND try(json_type(s)) = 'OBJECT' THEN s END AS j,
           CASE WHEN json_valid(s) AND try(json_type(s)) = 'OBJECT' THEN true ELSE false END AS is_object
    FROM msg
)
SELECT "partition", "offset", "timestamp", is_object,
       json_extract_string(j, '$.id') AS id,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.gender') AS gender,
       CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(j, '$.age') AS INTEGER) END AS age,
       json_extract_string(j, '$.city') AS city,
       json_extract_string(j, '$.state') AS state,
       json_extract_string(j, '$.pincode') AS pincode,
       json_extract_string(j, '$.phone_number') AS phone_number,
       json_extract_string(j, '$.constituency_id') AS constituency_id,
       json_extract_string(j, '$.candidate_id') AS candidate_id,
       CASE WHEN json_type(j, '$.voted_time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(j, '$.voted_time') AS BIGINT) END AS voted_time
FROM obj
