-- The final results from the feed's latest scores and the full ledger.
WITH scores AS {latest_events}, ledger AS {accumulate_ledger}
SELECT * FROM {final_results}
