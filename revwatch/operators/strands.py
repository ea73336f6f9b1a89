"""Split a track written by multiple devices into per-device sequences of readings (strands).

Devices report at a fixed period, so a reading can follow one taken up to five periods earlier, within
a jitter tolerance. Each reading selects a successor and a predecessor, ranked by fewest periods
apart, then closest speed (nulls last), then lowest ID. Mutual matches are linked.

Links are computed per car and time bucket without generating candidate pairs, however many devices
report concurrently. Segments are then merged across buckets using connected components.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to
from revwatch.functions.clock import SECOND
from revwatch.operators.components import connected_components
from revwatch.operators.joins import lookup_join
from revwatch.operators.tracks import get_time_bucket_width
from revwatch.session import shuffle_partitions
from revwatch.sources.workspace import materialize_step, temporary_steps

PERIOD = 2 * SECOND
MAX_PERIODS = 5
JITTER = 20_000

_MAX_GAP = MAX_PERIODS * PERIOD + JITTER
_ROWS_PER_CALL = 100_000
_NO_MATCH = np.iinfo(np.int64).max
_SEGMENTS_SCHEMA = (
    "reading_id long, car_id long, time_us long, piece long, follows long"
)

# Pickle the NumPy UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_strands(track: DataFrame) -> DataFrame:
    """Assign each reading to a strand, identified by the ID of the strand's first reading.

    Returns `reading_id`, `car_id`, `time_us`, `strand_id` and `strand_readings`.
    """
    spark = track.sparkSession
    width = get_time_bucket_width(spark)
    time = F.col("time_us")
    # Checking for a mutual match needs readings up to `_MAX_GAP` either side of the later reading.
    first_bucket = floor_to(time - _MAX_GAP, width)
    last_bucket = floor_to(time + _MAX_GAP, width)
    num_batches = max(track.count() // _ROWS_PER_CALL, shuffle_partitions(spark))
    with temporary_steps(spark) as store:
        segmented = store(
            track.select("reading_id", "car_id", "time_us", "speed")
            .withColumn(
                "slice", F.explode(F.sequence(first_bucket, last_bucket, F.lit(width)))
            )
            .withColumn(
                "call", F.pmod(F.xxhash64("car_id", "slice"), F.lit(num_batches))
            )
            .groupBy("call")
            .applyInArrow(
                lambda readings: _build_segments(width, readings), _SEGMENTS_SCHEMA
            )
        )
        predecessor_links = segmented.selectExpr(
            "follows AS reading_id", "piece AS source"
        )
        edges = predecessor_links.join(
            segmented.selectExpr("reading_id", "piece AS target"), "reading_id"
        )
        components = connected_components(edges).withColumnRenamed("node", "piece")
        joined = lookup_join(segmented, components, ["piece"])
        joined = joined.withColumn("strand", F.coalesce("component", "piece"))
        strand_stats = joined.groupBy("strand").agg(
            F.min_by("reading_id", time).alias("strand_id"),
            F.count("*").alias("strand_readings"),
        )
        labelled = lookup_join(joined, store(strand_stats), ["strand"])
        return materialize_step(
            labelled.drop("piece", "follows", "component", "strand")
        )


def _build_segments(width: int, readings: pa.Table) -> pa.Table:
    """Link each bucket's readings into segments. `follows` is a predecessor in an earlier bucket."""
    readings = readings.sort_by(
        [(name, "ascending") for name in ("car_id", "slice", "time_us")]
    )
    ids, car_ids, bucket_starts = (
        readings[name].to_numpy() for name in ("reading_id", "car_id", "slice")
    )
    offsets = readings["time_us"].to_numpy() - bucket_starts
    in_bucket = (offsets >= 0) & (offsets < width)
    # Map all buckets onto one time axis, with enough padding to prevent links between them.
    bucket_idx = np.cumsum(
        (car_ids != np.roll(car_ids, 1)) | (bucket_starts != np.roll(bucket_starts, 1))
    )
    times = offsets + bucket_idx * (width + 4 * _MAX_GAP)
    speeds = readings["speed"].to_numpy().astype(float)

    row_idx = np.arange(len(ids))
    prev_idx, next_idx = (
        _find_link_candidates(times, speeds, ids, direction) for direction in (-1, 1)
    )
    is_linked = (prev_idx >= 0) & (next_idx[prev_idx] == row_idx)
    roots = np.where(is_linked & in_bucket[prev_idx], prev_idx, row_idx)
    while (roots[roots] != roots).any():
        roots = roots[roots]
    predecessor_ids = pa.array(ids[prev_idx], mask=~is_linked | in_bucket[prev_idx])
    segments = readings.select(["reading_id", "car_id", "time_us"]).append_column(
        "piece", [ids[roots]]
    )
    return segments.append_column("follows", predecessor_ids).filter(in_bucket)


def _find_link_candidates(
    times: np.ndarray, speeds: np.ndarray, ids: np.ndarray, direction: int
) -> np.ndarray:
    """Return the index of each reading's best match in the given time direction, or -1 if none."""
    low, high = np.zeros((2, len(times)), np.int64)
    for periods in range(1, MAX_PERIODS + 1):
        unmatched = low == high
        expected_times = times[unmatched] + direction * periods * PERIOD
        low[unmatched] = times.searchsorted(expected_times - JITTER)
        high[unmatched] = times.searchsorted(expected_times + JITTER, "right")
    by_speed = _find_nearest_in_range(speeds, ids, low, high)
    by_lowest_id = _find_nearest_in_range(
        np.zeros(len(ids)), ids, low, np.where(by_speed < 0, high, low)
    )
    return np.maximum(by_speed, by_lowest_id)


def _find_nearest_in_range(
    values: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of each value's nearest match in [`low`, `high`), breaking ties by lowest ID.

    Each range decomposes into a few aligned blocks with power-of-two sizes. Once a level's blocks
    are sorted, two binary searches find the nearest values in any of them. NaN never matches.
    """
    best_idx = np.full(len(ids), -1)
    best_distances = np.full(len(ids), np.inf)
    valid_idx = np.flatnonzero(~np.isnan(values))
    valid_idx = valid_idx[np.lexsort((ids[valid_idx], values[valid_idx]))]
    ranks = np.searchsorted(values[valid_idx], values)
    low, high, level = low.copy(), np.where(np.isnan(values), low, high), 0
    while (low < high).any():
        sorted_idx = valid_idx[np.argsort(valid_idx >> level, kind="stable")]
        keys = np.append(
            (sorted_idx >> level) * len(ids) + ranks[sorted_idx], _NO_MATCH
        )
        for bound, blocks in (low, low), (high, high - 1):
            active_idx = np.flatnonzero((low < high) & (bound % 2 == 1))
            insert_pos = keys.searchsorted(
                blocks[active_idx] * len(ids) + ranks[active_idx]
            )
            for pos in insert_pos, keys.searchsorted(keys[insert_pos - 1]):
                in_block = keys[pos] // len(ids) == blocks[active_idx]
                query_idx = active_idx[in_block]
                match_idx = sorted_idx[pos[in_block]]
                distance = np.abs(values[match_idx] - values[query_idx])
                wins_tie = (distance == best_distances[query_idx]) & (
                    ids[match_idx] < ids[best_idx[query_idx]]
                )
                is_better = (distance < best_distances[query_idx]) | wins_tie
                best_idx[query_idx[is_better]], best_distances[query_idx[is_better]] = (
                    match_idx[is_better],
                    distance[is_better],
                )
        low = (low + 1) // 2
        high = high // 2
        level = level + 1
    return best_idx
