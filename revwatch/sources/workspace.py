"""Storage for intermediate results that tolerates executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from revwatch.session import runs_locally, setting, shuffle_partitions
from revwatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Local sessions fall back to a temporary directory that is deleted on exit. There is no fallback
    on a cluster, where each node would see a different temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="revwatch-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/revwatch/{label}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, for results that feed back into iterative joins.

    A checkpoint inherits its plan's size estimate, which each join multiplies. After about twenty
    iterations the estimate has millions of digits and planning stalls. A table reports its real size.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "step"))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of `materialize_step` whose tables are deleted when the `with` block exits.

    Any results derived from those tables must be written elsewhere before then.
    """
    steps_dir = scratch_path(spark, "steps")
    step_ids = count()
    cleanup = files.make_folder_with_cleanup(spark, steps_dir)
    try:
        yield lambda rows: _write_and_read_back(rows, f"{steps_dir}/{next(step_ids)}")
    finally:
        cleanup()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, eagerly deleting the now-unneeded shuffle files."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint `rows` partitioned and sorted by `keys`, so sort-merge joins don't shuffle them."""
    spark = rows.sparkSession
    # A checkpoint preserves its partitioning and sort order only if planned with AQE disabled.
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        repartitioned = rows.repartition(shuffle_partitions(spark), *keys)
        return materialize(repartitioned.sortWithinPartitions(*keys))
