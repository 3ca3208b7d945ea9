-- The live count ends equal to the batch count.
SELECT * FROM ({enriched_tally}) t
