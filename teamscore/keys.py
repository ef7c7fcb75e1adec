"""Key columns for each level of the tournament hierarchy."""

TOURNAMENT_KEY = ["tournament_id"]
ROUND_KEY = ["tournament_id", "rnd"]
MATCH_KEY = ["tournament_id", "rnd", "tabl"]
SEGMENT_KEY = ["tournament_id", "rnd", "segment", "tabl"]
BOARD_KEY = [*SEGMENT_KEY, "board"]
SLOT_KEY = [*BOARD_KEY, "room"]

# All tables in a round play the same deal for a given segment and board number.
DEAL_KEY = ["tournament_id", "rnd", "segment", "board"]

# Identifies a team's entry in a tournament.
ENTRANT_KEY = ["tournament_id", "team_id"]
