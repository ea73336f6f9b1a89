"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

A fingerprint is the bitwise majority of the hashes of a text's word shingles. Documents whose
fingerprints are within a small Hamming distance share an edge, and each connected component forms
a group. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revwatch.llm.corpus import (
    document_key,
    read_corpus,
    unique_column_name,
    to_utf8_bytes,
)
from revwatch.llm.covering import ANCHOR_SIZE, find_near_duplicate_edges
from revwatch.llm.tasks import slice_udf
from revwatch.operators.components import connected_components
from revwatch.operators.joins import salted_join
from revwatch.sources.workspace import Store, materialize_step, temporary_steps

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text shorter than `shingle_words` is treated as a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    anchor_size: int = ANCHOR_SIZE,
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a group of near duplicates.

    Returns only `doc_id`, `text_hash`, `fingerprint`, `component_id` (the smallest `doc_id` in the
    connected component) and `is_first` (whether the document is the group's representative).

    Null ids sort last, so `component_id` is null only if every id in the group is null. Duplicate
    rows get identical results. Texts with no words share fingerprint zero and are grouped together.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = docs.sparkSession
    simhash_udf = slice_udf(
        spark, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprints = docs.select(
        document_key().alias("key"),
        simhash_udf(to_utf8_bytes("text")).alias("fingerprint"),
    )
    with temporary_steps(spark) as store:
        groups = group_fingerprints(
            store(fingerprints), max_distance, store, anchor_size
        )
        return materialize_step(
            groups.select(
                "key.*",
                "fingerprint",
                F.col("first.doc_id").alias("component_id"),
                (F.col("key") == F.col("first")).alias("is_first"),
            )
        )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    store: Store,
    anchor_size: int = ANCHOR_SIZE,
) -> DataFrame:
    """Add `first`, the smallest document `key` in the connected component of each `fingerprint`."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, store, anchor_size)
    )
    members = store(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint",
            "senior",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("senior")["key"].alias("first")
    )
    labels = salted_join(
        members.drop("senior"),
        representatives,
        ["component"],
        spread=F.col("fingerprint"),
    )
    return salted_join(
        fingerprints, labels.drop("component"), ["fingerprint"], spread=F.col("key")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, preserving all columns.

    Ties between rows with the same id and text are broken by the other columns, cast to a string.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.filter("is_first")
        .select(F.struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    return (
        docs.withColumns({key_col: document_key(), rank_col: tiebreaker})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, rank_col)
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest `doc_id` in its group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")
