-- Distinct candidate ids per non-NULL constituency_id, sorted.
SELECT constituency_id, list_sort(list(DISTINCT id)) AS candidate_ids,
       CAST(count(DISTINCT id) AS INTEGER) AS candidate_count
FROM candidates WHERE constituency_id IS NOT NULL GROUP BY constituency_id
