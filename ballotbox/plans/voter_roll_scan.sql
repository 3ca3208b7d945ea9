-- Every voter row exactly once.
SELECT * FROM voters
