"""Hamming similarity join on 64-bit fingerprints using anchor points (Afrati et al., ICDT 2014).

The anchors are the 4,096 codewords of the binary Golay code, which has length 23 and covering
radius 3: every 23-bit word is within 3 bits of exactly one anchor, called its home anchor. Each
fingerprint is replicated to all anchors within that radius plus the threshold, which includes the
home anchor of every near duplicate. At a threshold of 3, the average replication factor is 71.

An anchor with too many home fingerprints is subpartitioned by applying the same code to the next 23
bits, and then to the last 18. Distance beyond the covering radius accumulates in `spent` and counts
against the threshold, so the second block yields 4,096 times as many anchors for 4.2 times as many
rows. Anchors that are oversized only because of non-home replicas, or still oversized after the
last block, are split into tiles. This skew handling does not change which matches are found.
"""

from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.tasks import map_groups
from revwatch.operators.joins import lookup_join
from revwatch.sources.workspace import Store

ANCHOR_SIZE = 32_768
MAX_THRESHOLD = 6

# The binary Golay code: its length, check bits, covering radius and generator polynomial.
_LENGTH = 23
_CHECKS = 11
_RADIUS = 3
_GENERATOR = 0b1100_0111_0101
_COMPARISON_BATCH_SIZE = 1 << 20
# When an anchor's home fingerprint count is below this fraction of the anchor size limit, direct
# comparison is cheaper than splitting on another block.
_HOME_SHARE = 1 / 8


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    threshold: int,
    store: Store,
    anchor_size: int = ANCHOR_SIZE,
) -> DataFrame:
    """Return `source`-`target` edges with the same connectivity as all pairs within `threshold` bits.

    `fingerprints` must contain distinct `fingerprint` values and is scanned multiple times. Each
    anchor emits a spanning forest of its matching pairs, so it has fewer edges than input rows.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"the bit distance must be between 0 and {MAX_THRESHOLD}")
    moves_df = fingerprints.sparkSession.createDataFrame(anchor_moves(threshold))
    visits = fingerprints.select(
        "fingerprint", F.lit(0).alias("anchor"), F.lit(0).alias("spent")
    )
    final_dfs = []
    home_count = F.count_if(F.col("spent") == 0).alias("homes")
    for shift in range(0, 64, _LENGTH):
        visits = _expand_to_anchors(visits, moves_df, shift).filter(
            F.col("spent") <= threshold
        )
        sizes_df = visits.groupBy("anchor").agg(F.count("*").alias("size"), home_count)
        skewed_anchors_df = store(sizes_df.filter(F.col("size") > anchor_size))
        if skewed_anchors_df.isEmpty():
            final_dfs.append(visits)
            break
        joined_df = lookup_join(visits, skewed_anchors_df, ["anchor"])
        should_split = (F.col("homes") > _HOME_SHARE * anchor_size) & F.lit(
            shift + _LENGTH < 64
        )
        final_dfs.append(
            joined_df.filter(F.col("size").isNull()).select(visits.columns)
        )
        final_dfs.append(
            _assign_tiles(joined_df.filter(~should_split), anchor_size).select(
                visits.columns
            )
        )
        visits = joined_df.filter(should_split).select(visits.columns)
    assigned_df = reduce(DataFrame.unionByName, final_dfs)
    assigned_df = assigned_df.select(
        "anchor", "fingerprint", (F.col("spent") == 0).alias("at_home")
    )
    return map_groups(
        assigned_df,
        "anchor",
        partial(_find_batch_edges, threshold),
        "source long, target long",
    )


@cache
def _bit_syndromes() -> list[int]:
    """Return the syndrome of each bit position i: x^i modulo the generator polynomial."""
    remainders = [1]
    while len(remainders) < _LENGTH:
        shifted = remainders[-1] << 1
        remainders.append(shifted ^ _GENERATOR if shifted >> _CHECKS else shifted)
    return remainders


@cache
def anchor_moves(threshold: int) -> pa.Table:
    """Build a lookup from each of the 2,048 syndromes to the XOR masks mapping a block to anchors.

    A codeword is identified by its top 12 bits, so `flips` stores only those bits of each mask.
    `excess` is the mask's Hamming weight beyond the covering radius.
    """
    flips = syndromes = np.zeros(1, np.int32)
    for bit, remainder in enumerate(_bit_syndromes()):
        can_extend = np.bitwise_count(flips) < _RADIUS + threshold
        flips = np.concatenate([flips, flips[can_extend] | 1 << bit])
        syndromes = np.concatenate([syndromes, syndromes[can_extend] ^ remainder])
    flips = flips[np.argsort(syndromes, kind="stable")]
    excess = np.maximum(np.bitwise_count(flips).astype(np.int8) - _RADIUS, 0)
    offsets = np.cumulative_sum(np.bincount(syndromes), include_initial=True)
    return pa.table(
        {
            "syndrome": np.arange(1 << _CHECKS, dtype=np.int32),
            "flips": pa.ListArray.from_arrays(
                offsets, (flips >> _CHECKS).astype(np.int16)
            ),
            "excess": pa.ListArray.from_arrays(offsets, excess),
        }
    )


def _syndrome(block: Column) -> Column:
    masks = [
        sum(
            (remainder >> check & 1) << bit
            for bit, remainder in enumerate(_bit_syndromes())
        )
        for check in range(_CHECKS)
    ]
    parities = [F.bit_count(block.bitwiseAND(mask)) % 2 for mask in masks]
    return sum(F.shiftleft(parity, check) for check, parity in enumerate(parities))


def _expand_to_anchors(visits: DataFrame, moves_df: DataFrame, shift: int) -> DataFrame:
    block = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << _LENGTH) - 1)
    codeword = F.shiftright(block, _CHECKS).bitwiseXOR(F.col("flips"))
    return (
        visits.withColumn("syndrome", _syndrome(block))
        .join(F.broadcast(moves_df), "syndrome", "left")
        .select(
            "fingerprint", "anchor", "spent", F.inline(F.arrays_zip("flips", "excess"))
        )
        .select(
            "fingerprint",
            F.xxhash64("anchor", codeword).alias("anchor"),
            (F.col("spent") + F.col("excess")).alias("spent"),
        )
    )


def _assign_tiles(visits: DataFrame, anchor_size: int) -> DataFrame:
    """Salt each skewed anchor into a grid of tiles.

    Home fingerprints are replicated across one grid row. Every fingerprint is also replicated down
    one grid column as a non-home copy, so each pair that must be compared shares a tile.
    """
    n_rows, n_cols = (
        F.ceil(2 * F.col(count_col) / anchor_size) for count_col in ("homes", "size")
    )
    salt = F.xxhash64("fingerprint")
    tile_idx = F.col("other")
    home_df = (
        visits.filter(F.col("spent") == 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_cols - 1)))
        .withColumn("anchor", F.xxhash64("anchor", F.pmod(salt, n_rows), tile_idx))
    )
    non_home_df = (
        visits.filter(F.col("homes") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_rows - 1)))
        .withColumn("anchor", F.xxhash64("anchor", tile_idx, F.pmod(salt, n_cols)))
    )
    return home_df.unionByName(non_home_df.withColumn("spent", F.lit(1)))


def _find_batch_edges(threshold: int, visits: pa.RecordBatch) -> pa.RecordBatch:
    anchors = visits["anchor"].to_numpy()
    values = visits["fingerprint"].to_numpy()
    is_home = visits["at_home"].to_numpy(zero_copy_only=False)
    boundaries = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1), len(anchors)]
    roots = np.concatenate(
        [
            start
            + _find_component_roots(
                values[start:end].view(np.uint64), is_home[start:end], threshold
            )
            for start, end in pairwise(boundaries)
        ]
    )
    is_non_root = values != values[roots]
    return pa.record_batch(
        {"source": values[is_non_root], "target": values[roots[is_non_root]]}
    )


def _find_component_roots(
    values: np.ndarray, is_home: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within a single anchor."""
    roots = np.arange(len(values))
    home_idx = np.flatnonzero(is_home)
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(values))
    for start in range(0, len(home_idx), batch_size):
        batch_idx = home_idx[start : start + batch_size]
        matches = np.flatnonzero(
            np.bitwise_count(values[batch_idx, None] ^ values) <= threshold
        )
        left = batch_idx[matches // len(values)]
        right = matches % len(values)
        while (roots[left] != roots[right]).any():
            endpoint_roots = roots[left], roots[right]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
