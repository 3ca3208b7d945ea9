-- Constituencies whose winner differs between the published counts and a recount.
WITH published AS (
    SELECT * FROM ({current_tally}) t QUALIFY row_number() OVER (
        PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) = 1),
recounted AS (
    SELECT * FROM ({enriched_tally}) t QUALIFY row_number() OVER (
        PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) = 1)
SELECT coalesce(p.constituency_id, r.constituency_id), p.candidate_id, p.party_name, p.vote_count,
       r.candidate_id, r.party_name, r.vote_count
FROM published p FULL JOIN recounted r ON p.constituency_id IS NOT DISTINCT FROM r.constituency_id
WHERE p.candidate_id IS DISTINCT FROM r.candidate_id
