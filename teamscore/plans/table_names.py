"""Names of the tables that several jobs share in an output folder."""

# Rescored versions of the archive tables.
TEAM_MATCHES = "team_matches"
SCORES = "scores"
SCALES = "tabvp"

# The value, source and version of every published slot amended by a feed event or a paper score.
AMENDED_SLOTS = "amended_slots"

# The paper scores that a live rescore last read from the folder it follows.
FOLLOWED_PAPER = "followed_paper"

# Withdrawn correction sheets, which all jobs exclude.
WITHDRAWN_SHEETS = "withdrawn_sheets"

# Slot updates staged by other jobs for the next rescore: the amendments produced by
# applying paper sheets, and the latest events read by the live jobs.
OFFERED_SLOTS = "offered_slots"
FEED_SCORES = "feed_scores"

# The ledger, and the entries from all change logs that have already been applied to it.
LEDGER = "ledger"
LEDGER_ENTRIES = "ledger_entries"

# The amounts that override some of those entries, and the snapshots in which each ruling was applied or revoked.
RULINGS = "rulings"
RULING_HISTORY = "ruling_history"

# The audit tables, one for each stage of a rescore. They cover every rescored match.
COMPLETE_BOARDS = "complete_boards"
BOARD_SCORES = "board_scores"
BALANCES = "balances"
ADJUSTMENTS = "adjustments"

REJECTED_TOURNAMENTS = "rejected_tournaments"

# The log of edits captured from exports, and the baseline corrections expected in the next export.
CAPTURED_CHANGES = "captured_changes"
EXPORT_BASE = "export_base"

# The live jobs' tables, with one row per scored match. The last holds the results included in the live standings.
LIVE_MATCHES, LIVE_RESULTS, CREDITED_RESULTS = LIVE_TABLES = (
    "live_matches",
    "live_results",
    "credited_results",
)

# The corrections that the live rescore last wrote for each match, and the snapshot they were written in.
LIVE_WRITES = "live_writes"
