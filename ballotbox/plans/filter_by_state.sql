-- Tally rows of the state Orvanda.
SELECT * FROM ({current_tally}) t WHERE state = 'Orvanda'
