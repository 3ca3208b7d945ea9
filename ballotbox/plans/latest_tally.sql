-- The current tally of the changelog.
SELECT * FROM ({current_tally}) t
