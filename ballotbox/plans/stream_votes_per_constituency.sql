-- The live votes-polled count ends equal to the batch count.
SELECT * FROM ({votes_per_constituency}) t
