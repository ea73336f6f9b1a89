"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.sources import files
from revwatch.sources.workspace import scratch_path

SLICE_BYTES = 2 << 20

_ARCHIVE = "revwatch-code.zip"
_Batch = TypeVar("_Batch", pa.Array, pa.RecordBatch)


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def slice_batches(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Split batches on row boundaries into slices of about `SLICE_BYTES` to bound memory usage."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)
        # Workers are reused across tasks and would otherwise hold peak memory during other stages.
        pa.default_memory_pool().release_unused()


def slice_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies `func` to one slice at a time."""
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_batches(batches))

    return F.arrow_udf(apply_to_slices, return_type)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each slice of `df`. Each call may return any number of rows."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, slice_batches(batches)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like `map_slices`, but slices are sorted by an integer `key` and never split a group.

    Unlike `applyInArrow`, each call receives many groups. The caller must bound each group's size.
    """
    ship_package(df.sparkSession)
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return partitioned.mapInArrow(
        lambda batches: map(func, _rebatch_by_key(batches, key)), schema
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, previous_key = [], 0, None
    for batch in slice_batches(batches):
        keys = batch[key].to_numpy()
        buffered_bytes += batch.nbytes
        if buffer and buffered_bytes >= SLICE_BYTES and keys[-1] != previous_key:
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            batch = batch.slice(last_group_start)
            buffer, buffered_bytes = [], batch.nbytes
        buffer.append(batch)
        previous_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
