-- Candidates whose published and recounted votes differ, or that one side lacks.
SELECT coalesce(p.constituency_id, r.constituency_id), coalesce(p.candidate_id, r.candidate_id),
       p.vote_count, r.vote_count, coalesce(r.vote_count, 0) - coalesce(p.vote_count, 0)
FROM ({current_tally}) p FULL JOIN ({enriched_tally}) r
    ON p.candidate_id = r.candidate_id AND p.constituency_id IS NOT DISTINCT FROM r.constituency_id
WHERE p.vote_count IS DISTINCT FROM r.vote_count
