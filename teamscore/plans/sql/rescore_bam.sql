-- The new values of the matches of board-a-match tournaments.
WITH ledger AS (SELECT * FROM opening_ledger)
SELECT tournament_id, rnd, tabl, vph, vpv, corrh, corrv FROM {rescored_matches} WHERE scoring_mode = 'BAM'
