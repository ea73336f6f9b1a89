"""Incremental Parquet tables with idempotent batch writes.

Each batch has a numeric id and its own partition directory, which becomes visible and immutable
once Spark commits it. Replaying a batch is therefore a no-op, failed batches are never read, and a
job can read a table while writing its next batch. Each table supports only one writer at a time.

A marker file lists the most recent batch ids so that per-batch overhead doesn't grow with the
table's history. It is only an optimisation: lookups fall back to a directory listing when the
marker is missing or older batches are needed.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revwatch.sources import files
from revwatch.sources.tables import is_committed, overwrite_writer

BATCH = "batch"

_MARKED_BATCHES = 64


@dataclass(frozen=True)
class BatchLog:
    """An append-only table. Reads include each row's batch id in the `batch` column."""

    spark: SparkSession
    path: str
    schema: str
    _removers: dict[int, Callable] = field(
        default_factory=dict, init=False, compare=False
    )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH}={batch}"

    def _begun(self) -> Iterator[int]:
        """Yield the ids of all started batches, committed or not, newest first."""
        try:
            marker_ids = json.loads(
                files.read_bytes(self.spark, f"{self.path}/_newest") or "[]"
            )
        except ValueError:
            marker_ids = []
        yield from marker_ids
        names = files.list_names(self.spark, self.path)
        listed_ids = {
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH}=")
        }
        yield from sorted(listed_ids.difference(marker_ids), reverse=True)

    def has(self, batch: int) -> bool:
        return is_committed(self.spark, self._folder(batch))

    def batches(self, after: int = -1, before: float = float("inf")) -> list[int]:
        newer_ids = takewhile(lambda batch: batch > after, self._begun())
        return sorted(
            batch for batch in newer_ids if batch < before and self.has(batch)
        )

    def latest(self, before: float = float("inf")) -> int:
        """Return the highest committed batch id below `before`, or -1 if there is none."""
        return next(
            (batch for batch in self._begun() if batch < before and self.has(batch)), -1
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Write a batch unless it is already committed."""
        if self.has(batch):
            return
        recent_ids = sorted(
            {batch, *islice(self._begun(), _MARKED_BATCHES)}, reverse=True
        )
        marker = json.dumps(recent_ids[:_MARKED_BATCHES]).encode()
        files.write_bytes(self.spark, f"{self.path}/_newest", marker)
        self._removers[batch] = files.make_folder_with_cleanup(
            self.spark, self._folder(batch)
        )
        schema = StructType.fromDDL(self.schema)
        overwrite_writer(df.select(*schema.fieldNames()).to(schema)).parquet(
            self._folder(batch)
        )
        for stale_id in self._removers.keys() - recent_ids:
            del self._removers[stale_id]

    def expire(self, before: int) -> None:
        """Delete batches with ids below `before`, limited to recent ones this instance wrote."""
        for batch in [batch for batch in self._removers if batch < before]:
            self._removers.pop(batch)()

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        batches = self.batches() if batches is None else batches
        schema = f"{self.schema}, {BATCH} long"
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog plus periodic snapshots.

    An upsert writes only the changed rows. A read merges the latest snapshot with up to
    `snapshot_every` batches of later changes. Key comparison is null-safe.

    Unless `keep_log` is set, a writer deletes the directories it created once the second-latest
    snapshot supersedes them. This gives readers a full snapshot interval in which to finish.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 25
    keep_log: bool = False

    @cached_property
    def changes(self) -> BatchLog:
        """The changelog of upserted rows. Full history is retained only with `keep_log`."""
        return BatchLog(self.spark, f"{self.path}/changes", self.schema)

    @cached_property
    def snapshots(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.path}/snapshots", f"{self.schema}, changed_in long"
        )

    def has(self, batch: int) -> bool:
        return self.changes.has(batch)

    def latest(self) -> int:
        return self.changes.latest()

    def is_new(self) -> bool:
        return self.latest() < 0

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert `df`, which must have unique keys, unless this batch was already applied."""
        if batch < self.latest() and not self.has(batch):
            raise ValueError(
                f"batch {batch} comes too late: {self.path} has later ones"
            )
        self.changes.append(df, batch)
        previous_snapshot_id = self.snapshots.latest()
        pending_ids = self.changes.batches(after=previous_snapshot_id)
        if len(pending_ids) < self.snapshot_every:
            return
        self.snapshots.append(
            self.read().withColumnRenamed(BATCH, "changed_in"), pending_ids[-1]
        )
        if not self.keep_log:
            self.snapshots.expire(before=previous_snapshot_id)
            self.changes.expire(before=previous_snapshot_id + 1)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Return the table state prior to batch `before`, with each row's last-modified `batch`.

        Time travel to before the second-latest snapshot requires `keep_log`.
        """
        snapshot_id = self.snapshots.latest(before)
        pending_ids = self.changes.batches(snapshot_id, before)
        if snapshot_id >= 0:
            snapshot = self.snapshots.read([snapshot_id])
            base = snapshot.drop(BATCH).withColumnRenamed("changed_in", BATCH)
        else:
            base, pending_ids = self.changes.read(pending_ids[:1]), pending_ids[1:]
        if not pending_ids:
            return base
        updates = self.changes.read(pending_ids)
        join_condition = [base[key].eqNullSafe(updates[key]) for key in self.keys]
        unchanged = base.join(updates, join_condition, "left_anti")
        if len(pending_ids) > 1:
            latest_record = F.max_by(F.struct(*updates.columns), BATCH).alias("newest")
            updates = updates.groupBy(*self.keys).agg(latest_record).select("newest.*")
        return unchanged.unionByName(updates)

    def current(self) -> DataFrame:
        """Return the current rows without the `batch` metadata column."""
        return self.read().drop(BATCH)
