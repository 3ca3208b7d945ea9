-- Tally rows per party name.
SELECT party_name, count(*) AS leading_constituencies_count
FROM ({current_tally}) t GROUP BY party_name
