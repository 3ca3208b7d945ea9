-- Live party results end equal to the batch party summary.
SELECT * FROM ({party_results_summary}) t
