-- Messages from each partition's first offset to the lower median of its distinct offsets.
WITH o AS (SELECT DISTINCT "partition", "offset" FROM tally_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rk,
             count(*) OVER (PARTITION BY "partition") AS n FROM o),
b AS (SELECT "partition", max("offset") FILTER (WHERE rk = (n - 1) // 2 + 1) AS last_offset
      FROM r GROUP BY "partition")
SELECT DISTINCT t."partition", t."offset", constituency_id, candidate_id, vote_count, party_name,
       constituency_name, candidate_name, state
FROM ({tally_messages}) t JOIN b ON t."partition" = b."partition" AND t."offset" <= b.last_offset
WHERE is_object
