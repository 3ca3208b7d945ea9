-- Distinct constituency names with results in Orvanda.
SELECT DISTINCT constituency_name FROM ({current_tally}) t WHERE state = 'Orvanda'
