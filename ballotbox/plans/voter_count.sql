-- Rows of the roll and distinct voter ids.
SELECT count(*) AS row_count, count(DISTINCT id) AS voter_ids FROM voters
