-- The compacted changelog equals the current tally.
SELECT * FROM ({current_tally}) t
