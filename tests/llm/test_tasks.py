"""Tests for Arrow batching in Python tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revwatch.llm.tasks import map_groups
from revwatch.session import setting


def test_map_groups_never_splits_a_group_across_batches(spark):
    def count_rows_per_key(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(batch["key"], return_counts=True)
        return pa.record_batch(
            {"key": keys, "size": counts, "call": np.full_like(keys, keys[0])}
        )

    key = F.floor(F.sqrt("id")).alias("key")
    df = spark.range(3600).select(key, F.repeat(F.lit("x"), 8000).alias("ballast"))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        actual = map_groups(
            df, "key", count_rows_per_key, "key long, size long, call long"
        ).collect()
    assert sorted(row[:2] for row in actual) == [(n, 2 * n + 1) for n in range(60)]
    assert len({row.call for row in actual}) > 8
