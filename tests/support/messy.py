"""Generate a synthetic test archive dominated by dirty data and edge cases.

Keys are drawn from small sets, so that duplicates, orphan rows, ties and tier boundaries all occur.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from teamscore.keys import SLOT_KEY
from tests.support.rows import INT_MAX, INT_MIN, Row, make_board_scores, write_archive

SETTINGS = {
    1: [("IMP", 4)],
    2: [("BAM", 4)],
    3: [("IMP", 3)],
    4: [("BAM", 3)],
    5: [("BAM", 1)],
    6: [("IMP", 2)],
    7: [("IMP", 0)],
    8: [("BAM", -3)],
    -9: [("IMP", INT_MAX)],
    2**40: [("BAM", 2)],
    11: [("IMP", 4), ("IMP", 4)],
    12: [("BAM", 4), (None, None)],
    13: [("BAM", None)],
    14: [("imp", 4)],
    15: [("BAM ", 4)],
    16: [(None, 4)],
    17: [],
}
# Single-board matches without penalties, so that teams often tie in the standings.
CLOSE_MATCH_SETTINGS = {21: [("IMP", 1)], 22: [("BAM", 1)], 23: [("BAM", 1)]}

ROUNDS = [-1, 1, 2, 5]
TABLES = [0, 1, 2, 3]
OUT_OF_RANGE_BOARDS = [0, -1, -4, 5, 9, INT_MIN, INT_MAX]
SCORES = [
    0,
    0,
    90,
    100,
    100,
    105,
    110,
    120,
    150,
    200,
    300,
    400,
    450,
    500,
    600,
    -50,
    -100,
    -110,
    -300,
    -450,
]
EDGE_CASE_SCORES = [None, None, None, 1, 7600, -7600, 7610, INT_MIN, INT_MAX]
POINTS = [None, 0.0, 0.0, -0.0, 0.1, 0.2, -0.3, 0.5, -1.0, 2.0, 6.0, 0.0001, -1234.5678]
TEAMS = [None, -5, 1, 2, 3, 4, 5, 6, 7, 7, 7, 2**50]
TEXTS = [None, "", "late", 'said "no",\nthen left ', "Żółć"]

# Timestamps cluster around the jobs' boundaries: a default cutoff date and the start of a year or month.
TIMESTAMPS = [
    datetime(2025, 6, 12, 19, 20, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
]
MINUTE_OFFSETS = [-45, -30, -15, -10, 0, 0, 10, 15, 30, 75]

CSV_FIELD_VALUES = [
    "1",
    "2",
    " 3 ",
    "+4",
    "-5",
    "007",
    "",
    r"\N",
    "x",
    "1.0",
    "1e2",
    "٣",
    "\t1",
    "2147483648",
    "A+",
    "60%",
]
LINE_ENDINGS = [
    "\n",
    "\n",
    "\r\n",
    "\r\r\n",
    "\n\n",
    ",\n",
    "\nrnd,segment,tabl,board,room,score,mecz\r\n",
]


def write_messy_archive(root: Path, seed: int = 0) -> str:
    """Write the archive generated from the given seed and return its path."""
    rng = _RandomRowGenerator(seed)
    keys = [
        dict(tournament_id=t, rnd=rnd, tabl=tabl)
        for t, rnd, tabl in product(SETTINGS, ROUNDS, TABLES)
    ]
    scores = [row for key in rng.some(keys, 0.9) for row in rng.scores(key)]
    feed_keys = rng.some(keys, 0.6)
    events = [row for key in feed_keys for row in rng.events(key, scores)]
    changes = [
        rng.change(key) for key in keys for _ in range(rng.choice([0, 0, 1, 2, 6]))
    ]
    matches = [
        rng.match(key) for key in rng.some(keys, 0.9) if key["tournament_id"] != 16
    ]
    # Add skew: one slot with many exact duplicates, and one with a long event history.
    scores += [
        {name: events[0][name] for name in SLOT_KEY} | {"score": 15, "mecz": 1}
    ] * 20
    events += [{**events[-1], **rng.score()} for _ in range(40)]
    for tournament_id, rnd, tabl in product(CLOSE_MATCH_SETTINGS, ROUNDS, TABLES):
        key = dict(tournament_id=tournament_id, rnd=rnd, tabl=tabl)
        matches.append(rng.match(key))
        scores += make_board_scores((rng.choice([-50, 0, 50]), 0), **key)
    return write_archive(
        root,
        scores=scores,
        team_matches=matches,
        tournament_settings=[
            dict(
                tournament_id=t,
                scoring_mode=mode,
                boardspersegment=boards,
                title=rng.choice(TEXTS),
            )
            for t, rows in (SETTINGS | CLOSE_MATCH_SETTINGS).items()
            for mode, boards in rows
        ],
        tabvp=[
            dict(tournament_id=t, dimp=rng.randrange(3), **rng.points("vpns", "vpew"))
            for t in rng.choices([*SETTINGS, 99], k=50)
        ],
        opening_ledger=[
            {**key, **rng.points("h_adj", "v_adj")} for key in rng.some(keys, 0.3)
        ],
        match_changes=rng.delivered(changes),
        score_events=rng.delivered(events),
        score_uploads=[rng.upload(upload_id) for upload_id in range(40)],
        teams=[
            dict(team_id=team, team_name=rng.choice(TEXTS))
            for team in (1, 2, 3, 7, 40, 41, 2**50)
        ],
        correction_uploads=[
            *map(rng.upload, range(15)),
            *(rng.sheet(upload_id, scores) for upload_id in range(15, 60)),
        ],
    )


class _RandomRowGenerator(random.Random):
    def some(self, rows: list[Row], fraction: float) -> list[Row]:
        return [row for row in rows if self.random() < fraction]

    def points(self, *columns: str) -> Row:
        return {column: self.choice(POINTS) for column in columns}

    def score(self) -> Row:
        values = EDGE_CASE_SCORES if self.random() < 0.08 else SCORES
        return {
            "score": self.choice(values),
            "mecz": self.choice([1, 1, 1, 1, 0, 2, None]),
        }

    def near(self, base_time: datetime) -> datetime:
        return base_time + timedelta(
            minutes=self.choice(MINUTE_OFFSETS),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def time(self) -> datetime:
        return self.near(self.choice(TIMESTAMPS))

    def scores(self, key: Row) -> list[Row]:
        rows = []
        for segment in self.choice([[1], [1], [1], [1, 2], [2], [0, 1, 3]]):
            boards = [
                *range(1, self.randint(2, 5)),
                *self.some(OUT_OF_RANGE_BOARDS, 0.03),
            ]
            for board in boards:
                rooms = (
                    [1, 2]
                    if self.random() < 0.85
                    else self.choices([0, 1, 1, 2, 2, 3], k=self.randint(1, 4))
                )
                rows += [
                    {
                        **key,
                        "segment": segment,
                        "board": board,
                        "room": room,
                        **self.score(),
                    }
                    for room in rooms
                ]
        return rows + self.some(rows, 0.02)

    def events(self, key: Row, scores: list[Row]) -> list[Row]:
        match_scores = [row for row in scores if key.items() <= row.items()]
        entries = (
            self.some(match_scores, 0.9)
            + self.some(self.scores(key), 0.3)
            + self.some(self.scores(key), 0.1)
        )
        base_time = self.choice(TIMESTAMPS)
        return [
            {
                **row,
                "entered_at": self.choice([*[self.near(base_time)] * 9, None]),
                "received_at": self.near(base_time),
            }
            for row in entries + self.some(entries, 0.1)
        ]

    def match(self, key: Row) -> Row:
        teams = {
            "home_team_id": self.choice(TEAMS),
            "visitor_team_id": self.choice(TEAMS),
        }
        starts_at = self.time() if self.random() < 0.9 else None
        return {
            **key,
            **self.points("vph", "vpv", "corrh", "corrv"),
            **teams,
            "starts_at": starts_at,
        }

    def change(self, key: Row) -> Row:
        corrections = self.points("old_corrh", "new_corrh", "old_corrv", "new_corrv")
        timestamps = {"changed_at": self.time(), "received_at": self.time()}
        return {
            **key,
            **corrections,
            **timestamps,
            "suppressed": self.choice([None, 0, 1, 1, 2]),
            "reason": self.choice(TEXTS),
        }

    def delivered(self, rows: list[Row]) -> list[Row]:
        """Assign random seq values (from negative to beyond double precision), duplicate some rows and shuffle."""
        seq_values = [*range(-20, len(rows) // 2), *range(2**60, 2**60 + len(rows))]
        sequenced_rows = [
            {**row, "seq": seq}
            for row, seq in zip(rows, self.sample(seq_values, len(rows)), strict=True)
        ]
        sequenced_rows += self.some(sequenced_rows, 0.1)
        return self.sample(sequenced_rows, len(sequenced_rows))

    def sheet(self, upload_id: int, scores: list[Row]) -> Row:
        """Build a correction upload with a director's rulings for a sample of one tournament's slots."""
        tournament_id = self.choice([*SETTINGS])
        rulings = ["A+", "A", "A-", "0%", "35%", "a+", "101%", "", "-50"]
        slots = self.some(
            [row for row in scores if row["tournament_id"] == tournament_id], 0.06
        )
        lines = (
            ",".join(
                [*(str(row[name]) for name in SLOT_KEY[1:]), self.choice(rulings), "1"]
            )
            for row in slots
        )
        return dict(
            upload_id=upload_id,
            tournament_id=tournament_id,
            uploaded_at=self.time(),
            body="\n".join(lines),
        )

    def upload(self, upload_id: int) -> Row:
        def make_csv_line() -> str:
            fields = [
                self.choice(CSV_FIELD_VALUES if self.random() < 0.15 else "12")
                for _ in range(7)
            ]
            return ",".join(fields) + self.choice(LINE_ENDINGS)

        text = self.choice(["", "\ufeff", "\ufeff\ufeff"]) + "".join(
            make_csv_line() for _ in range(self.randrange(12))
        )
        body = self.choice([text, text, text, text[:-4], None])
        return dict(
            upload_id=upload_id,
            tournament_id=self.choice([1, 2, 99]),
            uploaded_at=self.time(),
            body=body,
        )
