"""Incrementally written Parquet tables that stay readable if a writer is interrupted.

Each batch has its own directory and is committed only once Spark writes its ``_SUCCESS`` marker.
Committed batches are immutable, so readers need no locks and retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.ordering import get_latest_per_key
from staycourse.sources.outputs import OutputFolder

_BATCH_COLUMN = "written_in_batch"
_INITIAL_BATCH_NO = -1


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that commits each numbered batch exactly once."""

    folder: OutputFolder
    schema: str

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            int(name.removeprefix("batch=")) for name in self.folder.finished_tables()
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, unless an earlier attempt already committed it."""
        name = f"batch={batch_no}"
        if self.folder.has_table(name):
            # A replayed micro-batch must still be computed, or its streaming state is not saved.
            df.write.format("noop").mode("append").save()
        else:
            self.folder.write_table(name, df)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        paths = [self.folder.path(f"batch={batch_no}") for batch_no in batches]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus later changes.

    An upsert writes only the incoming rows. For each key, the version with the highest
    ``precedence`` values wins (nulls lowest), with ties going to the later batch. Every
    ``compact_after`` batches, changes are compacted into a new snapshot to keep reads cheap. A
    writer retains the latest two snapshots it created and never modifies those of another run.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 24,
    ) -> None:
        storage_schema = f"{schema}, {_BATCH_COLUMN} bigint"
        self._snapshots = AppendTable(folder.child("snapshots"), storage_schema)
        self._changes = AppendTable(folder.child("changes"), storage_schema)
        self._key = list(key)
        self._precedence = [*precedence, _BATCH_COLUMN]
        self._compact_after = compact_after
        self._own_snapshots: list[Callable[[], None]] = []

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists. ``df`` must have one row per key."""
        if not self._snapshots.batches():
            self._snapshots.append(
                _with_batch_no(df, _INITIAL_BATCH_NO), _INITIAL_BATCH_NO
            )

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert rows by key. Streams pass their ``batch_no``; otherwise it auto-increments."""
        committed_batches = self._changes.batches()
        if batch_no is None:
            batch_no = max(committed_batches, default=_INITIAL_BATCH_NO) + 1
        self._changes.append(_with_batch_no(df, batch_no), batch_no)
        if len({*committed_batches, batch_no}) % self._compact_after == 0:
            self._compact(batch_no)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current rows, or the table's state before the given batch."""
        return self._current(before).drop(_BATCH_COLUMN)

    def _compact(self, batch_no: int) -> None:
        cleanup = self._snapshots.folder.claim(f"batch={batch_no}")
        self._snapshots.append(self._current(before=batch_no + 1), batch_no)
        self._own_snapshots += [cleanup] if cleanup else []
        if len(self._own_snapshots) > 2:
            self._own_snapshots.pop(0)()

    def _current(self, before: float) -> DataFrame:
        snapshot_batches = [n for n in self._snapshots.batches() if n < before][-1:]
        since = max(snapshot_batches, default=_INITIAL_BATCH_NO)
        changes = self._changes.read(
            [n for n in self._changes.batches() if since < n < before]
        )
        changes = get_latest_per_key(changes, self._key, self._precedence)
        if not snapshot_batches:
            return changes
        # Only changed keys are sorted; the rest of the snapshot skips deduplication.
        snapshot = self._snapshots.read(snapshot_batches)
        candidates_df = snapshot.join(changes, self._key, "left_semi").unionByName(
            changes
        )
        unchanged_df = snapshot.join(changes, self._key, "left_anti")
        latest_df = get_latest_per_key(candidates_df, self._key, self._precedence)
        return unchanged_df.unionByName(latest_df).select(*snapshot.columns)


def _with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
    return df.withColumn(_BATCH_COLUMN, F.lit(batch_no).cast("bigint"))
