"""Approximate membership tests of event ids against the archive.

Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table with one row per
256-bit block. Each id sets eight bits in a single block. At 16 bits per id, the false positive rate
is about 0.13%, and there are no false negatives. Storing the filter as a table lets it scale with
the archive: it does not have to fit on one machine, and probing it is an ordinary join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.basics import is_true
from revwatch.functions.readings import has_event_id
from revwatch.operators.messages import decode
from revwatch.sources.tables import read_table_at, read_table, replace_table
from revwatch.sources.workspace import scratch_path

BITS_PER_ID = 16

_WORDS = tuple(f"word_{index}" for index in range(4))
_BLOOM_FILTER_SCHEMA = "num_blocks long, block long, " + ", ".join(
    f"{word} long" for word in _WORDS
)


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_blocks))


def _bit_masks() -> dict[str, Column]:
    """Return per-word masks for `event_id`, using five bits of a second hash per half-word."""
    bit_hash = F.xxhash64(F.lit("bits"), "event_id")

    def bit_mask(half: int) -> Column:
        position = F.shiftright(bit_hash, 5 * half).bitwiseAND(31).cast("int") + 32 * (
            half % 2
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }


def store_bloom_filter(
    readings: DataFrame, path: str, bits_per_id: int = BITS_PER_ID
) -> None:
    """Write a Bloom filter of the readings' event ids, sized by approximate distinct count."""
    ids = readings.filter(has_event_id())
    num_distinct_ids = ids.agg(F.approx_count_distinct("event_id")).first()[0]
    num_blocks = max(1, math.ceil(num_distinct_ids * bits_per_id / (64 * len(_WORDS))))
    blocks = ids.groupBy(_block(num_blocks).alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    )
    replace_table(blocks.withColumn("num_blocks", F.lit(num_blocks).cast("long")), path)


def probe_bloom_filter(ids: DataFrame, path: str) -> DataFrame:
    """Add `maybe_archived` to rows with distinct event ids, using only the filter at `path`."""
    bloom_filter = read_table_at(ids.sparkSession, path, _BLOOM_FILTER_SCHEMA)
    (num_blocks,) = bloom_filter.select("num_blocks").first() or (1,)
    word_matches = (
        F.col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    )
    return (
        ids.withColumn("block", _block(num_blocks))
        .join(bloom_filter, "block", "left")
        .select(
            *ids.columns,
            is_true(reduce(operator.and_, word_matches)).alias("maybe_archived"),
        )
    )


def run_approx_already_archived(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a Bloom filter of archived event ids and flag incoming ids that may be archived."""
    output = output or scratch_path(spark, "archived-ids")
    store_bloom_filter(read_table(spark, data_dir, "readings"), output)
    incoming = decode(read_table(spark, data_dir, "sensor_messages"), ["event_id"])
    ids = (
        incoming.filter(has_event_id())
        .groupBy("event_id")
        .agg(F.count("*").alias("num_messages"))
    )
    return probe_bloom_filter(ids, output)
