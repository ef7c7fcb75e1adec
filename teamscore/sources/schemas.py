"""Schemas for all archive tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Extra column identifying a change's source log. Each log has its own ``seq``; the archive's own log needs no name.
CHANGE_LOG = "change_log"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MATCH_KEY_TYPES = {"tournament_id": BIGINT, "rnd": INT, "tabl": INT}
_SLOT_KEY_TYPES = {
    "tournament_id": BIGINT,
    "rnd": INT,
    "segment": INT,
    "tabl": INT,
    "board": INT,
    "room": INT,
}
_UPLOADS_SCHEMA = _build_schema(
    upload_id=BIGINT, tournament_id=BIGINT, uploaded_at=TIMESTAMP, body=STRING
)

SCHEMAS = {
    "scores": _build_schema(**_SLOT_KEY_TYPES, score=INT, mecz=INT),
    "team_matches": _build_schema(
        **_MATCH_KEY_TYPES,
        vph=DOUBLE,
        vpv=DOUBLE,
        corrh=DOUBLE,
        corrv=DOUBLE,
        home_team_id=BIGINT,
        visitor_team_id=BIGINT,
        starts_at=TIMESTAMP,
    ),
    "tournament_settings": _build_schema(
        tournament_id=BIGINT, boardspersegment=INT, scoring_mode=STRING, title=STRING
    ),
    "tabvp": _build_schema(tournament_id=BIGINT, dimp=INT, vpns=DOUBLE, vpew=DOUBLE),
    "opening_ledger": _build_schema(**_MATCH_KEY_TYPES, h_adj=DOUBLE, v_adj=DOUBLE),
    "match_changes": _build_schema(
        **_MATCH_KEY_TYPES,
        seq=BIGINT,
        old_corrh=DOUBLE,
        new_corrh=DOUBLE,
        old_corrv=DOUBLE,
        new_corrv=DOUBLE,
        suppressed=INT,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        reason=STRING,
    ),
    "score_events": _build_schema(
        **_SLOT_KEY_TYPES,
        seq=BIGINT,
        score=INT,
        mecz=INT,
        entered_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "score_uploads": _UPLOADS_SCHEMA,
    "correction_uploads": _UPLOADS_SCHEMA,
    "teams": _build_schema(team_id=BIGINT, team_name=STRING),
}
