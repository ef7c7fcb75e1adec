-- How the scores are stored does not change their balances.
FROM {segment_balances}
