"""The baseline for detecting edits in the next match export: the corrections last exported or published.

A batch rescore writes directly to the baseline. A live rescore usually has its own output folder, so it
logs its writes there, and the baseline's folder stores a high-water mark of the last live snapshot it merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from teamscore.keys import MATCH_KEY
from teamscore.plans.table_names import EXPORT_BASE, LIVE_WRITES, TEAM_MATCHES
from teamscore.skew.joins import force_shuffle_join
from teamscore.sources import files
from teamscore.sources.archive import create_empty_table
from teamscore.sources.snapshots import SnapshotTransaction, Snapshot, SnapshotError

CORRECTION_COLUMNS = [*MATCH_KEY, "corrh", "corrv"]
LIVE_MARK = "live_writes_taken_in"


class ExportBase:
    """An output folder's export baseline, plus any live writes that have not been merged yet.

    Live writes are read from ``live_from``, which defaults to the last folder specified, or else this one.
    Writes after that folder's ``live_snapshot`` version are deferred to a later export.
    """

    def __init__(
        self,
        txn: SnapshotTransaction,
        live_from: str | None = None,
        live_snapshot: int | None = None,
    ) -> None:
        self._draft, self._writes = txn, None
        live_path, merged_version = txn.marks.get(LIVE_MARK, (None, 0))
        if live_from:
            requested_path, output_path = (
                files.qualify_path(txn.spark, path) for path in (live_from, txn.out)
            )
            if requested_path != (live_path or output_path):
                live_path = None if requested_path == output_path else requested_path
                merged_version = 0

        live = Snapshot(txn.spark, live_path or txn.out, live_snapshot)
        if live_from and not live.has(LIVE_WRITES):
            raise SnapshotError(f"no live rescore has published to {live_from}")
        if live_snapshot is None and 0 < live.version < merged_version:
            # The live rescore restarted from scratch in the same folder, so reset the high-water mark.
            merged_version = 0
        if live.has(LIVE_WRITES) and live.version > merged_version:
            self._writes = (
                live.read(LIVE_WRITES)
                .where(col("written_in") > merged_version)
                .select(CORRECTION_COLUMNS)
            )
        self._mark = (live_path, max(merged_version, live.version))

    def corrections(self) -> DataFrame:
        """Return the baseline corrections to diff an export against, with pending live writes applied."""
        table_name = next(filter(self._draft.has, (EXPORT_BASE, TEAM_MATCHES)), None)
        stored = (
            self._draft.read(table_name)
            if table_name
            else create_empty_table(self._draft.spark, TEAM_MATCHES)
        ).select(CORRECTION_COLUMNS)
        return (
            stored
            if self._writes is None
            else stored.join(self._writes, MATCH_KEY, "left_anti").union(self._writes)
        )

    def replace(self, export: DataFrame) -> None:
        """Store an export as the baseline for the next comparison."""
        self._draft.replace(EXPORT_BASE, export.select(CORRECTION_COLUMNS))
        self._draft.marks[LIVE_MARK] = self._mark

    def overwrite(self, written_rows: DataFrame) -> None:
        """Merge pending live writes into the baseline, then upsert the rows published by a batch rescore."""
        if not self._draft.has(EXPORT_BASE):
            self._draft.replace(EXPORT_BASE, self.corrections())
        elif self._writes is not None:
            self._draft.upsert(EXPORT_BASE, self._writes, MATCH_KEY)
        self._draft.upsert(
            EXPORT_BASE, written_rows.select(CORRECTION_COLUMNS), MATCH_KEY
        )
        self._draft.marks[LIVE_MARK] = self._mark

    def overwrite_all(self, written_rows: DataFrame) -> None:
        """Merge a full rescore into the baseline in a single write. Matches seen only in an export are retained."""
        retained_rows = self.corrections().join(
            force_shuffle_join(written_rows.select(MATCH_KEY)), MATCH_KEY, "left_anti"
        )
        self.replace(written_rows.select(CORRECTION_COLUMNS).unionByName(retained_rows))


def record_batch_writes(
    txn: SnapshotTransaction, written_rows: DataFrame, all_matches: bool = False
) -> None:
    """Record a rescore's writes in the baseline so that they are not detected as edits in later exports.

    Until an export or a live write has been recorded, the matches table serves as the baseline.
    """
    if txn.has(EXPORT_BASE) or txn.has(LIVE_WRITES):
        baseline = ExportBase(txn)
        (baseline.overwrite_all if all_matches else baseline.overwrite)(written_rows)


def record_live_writes(
    txn: SnapshotTransaction, written_rows: DataFrame, previous_rows: DataFrame | None
) -> None:
    """Record the rows of a live batch that differ from ``previous_rows``, so that replays are idempotent."""
    changed_rows = (
        written_rows
        if previous_rows is None
        else written_rows.subtract(previous_rows.select(written_rows.columns))
    )
    version_col = lit(txn.version + 1).cast("long").alias("written_in")
    txn.upsert(
        LIVE_WRITES, changed_rows.select(*CORRECTION_COLUMNS, version_col), MATCH_KEY
    )
