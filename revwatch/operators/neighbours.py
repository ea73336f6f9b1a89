"""Approximate k-nearest-neighbour search with a guaranteed error bound and no all-pairs comparison.

The vector space is partitioned into Voronoi cells of bounded size by recursively splitting oversized
cells around pivots sampled from their points. Each point first searches its own cell to bound the
distance to its k-th neighbour. It then probes every other cell whose boundary is near enough for it
to contain a neighbour that is closer by more than the approximation factor, `slack`. The number of
cells and candidates per point is otherwise unlimited.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from revwatch.functions.basics import clamp
from revwatch.operators.joins import lookup_join
from revwatch.session import shuffle_partitions
from revwatch.sources.workspace import (
    Store,
    materialize,
    materialize_step,
    temporary_steps,
)

APPROXIMATION_FACTOR = 1.1
CELL_SIZE = 2048

# Lower and upper bounds on the expected number of pivots used to split a cell.
_PIVOT_COUNT_RANGE = (16, 1024)
_ROWS_PER_CALL = 8192
_ROUNDING_TOLERANCE = 1e-6
_ASSIGNMENT_SCHEMA = "id long, vector array<double>, cell long, radius double"
_PAIRS_SCHEMA = "id long, neighbour long, distance double"

# Pickle the NumPy UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    points: DataFrame,
    k: int,
    slack: float = APPROXIMATION_FACTOR,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the k nearest other points for each (`id`, `vector`) row.

    Returns `id`, `neighbour`, its rank as `place`, and its exact `distance`. No distance exceeds
    `slack` times the distance to the true k-th neighbour; `slack=1` gives an exact search.
    """
    if cell_size <= k:
        raise ValueError("a cell must hold more than k points")
    points = materialize(points)
    # k + 1 duplicates of a vector provide enough neighbours for any point, including each other.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    search_points = materialize(
        points.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    )
    ids_by_vector = search_points.groupBy("vector").agg(
        F.collect_list("id").alias("twins")
    )
    duplicate_pairs = (
        lookup_join(
            points, ids_by_vector.filter(F.size("twins") > k), ["vector"], "inner"
        )
        .filter(~F.array_contains("twins", F.col("id")))
        .select(
            "id", F.explode("twins").alias("neighbour"), F.lit(0.0).alias("distance")
        )
    )
    neighbour_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    with temporary_steps(points.sparkSession) as store:
        return materialize_step(
            _find_candidate_pairs(search_points, k, slack, cell_size, store)
            .unionByName(duplicate_pairs)
            .select("id", neighbour_rank.alias("place"), "neighbour", "distance")
            .filter(F.col("place") <= k)
        )


def _find_candidate_pairs(
    points: DataFrame, k: int, slack: float, cell_size: int, store: Store
) -> DataFrame:
    assignments = points.select("id", "vector").withColumns(
        {"cell": F.lit(0).cast("long"), "radius": F.lit(float("inf"))}
    )
    pivots_by_level = []
    while not (
        oversized_cells := _find_oversized_cells(assignments, cell_size)
    ).isEmpty():
        pivots_by_level.append(
            materialize(
                _sample_pivots(
                    assignments, oversized_cells, cell_size, len(pivots_by_level)
                )
            )
        )
        assign_cells = partial(_assign_to_nearest_pivot, k=k, slack=slack)
        assignments = store(
            _apply_per_cell(
                assignments, pivots_by_level[-1], assign_cells, _ASSIGNMENT_SCHEMA
            )
        )

    queries = assignments
    if pivots_by_level:
        bounded_queries = _repartition_and_group(assignments, "cell").applyInArrow(
            lambda rows: _tighten_radius(rows, k), _ASSIGNMENT_SCHEMA
        )
        queries = materialize(bounded_queries)
    for pivots in pivots_by_level:
        replicate = partial(_replicate_to_nearby_cells, slack=slack)
        queries = store(_apply_per_cell(queries, pivots, replicate, _ASSIGNMENT_SCHEMA))
    return _apply_per_cell(
        queries, assignments, partial(_search_cell, k=k), _PAIRS_SCHEMA
    )


def _find_oversized_cells(assignments: DataFrame, cell_size: int) -> DataFrame:
    return assignments.groupBy("cell").count().filter(F.col("count") > cell_size)


def _sample_pivots(
    assignments: DataFrame, oversized_cells: DataFrame, cell_size: int, level: int
) -> DataFrame:
    """Sample enough pivots to leave child cells about a quarter full. `id` is the child cell ID."""
    num_pivots = clamp(4 * F.col("count") / cell_size, *_PIVOT_COUNT_RANGE)
    sample_hash = F.xxhash64("id", F.lit(level))
    sampled = lookup_join(assignments, oversized_cells, ["cell"], "inner").filter(
        F.pmod(sample_hash, "count") < num_pivots
    )
    return sampled.groupBy("cell", "vector").agg(F.min(sample_hash).alias("id"))


def _apply_per_cell(
    rows: DataFrame,
    residents: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Salt each cell's `rows` into batches and apply `func` to each with the cell's `residents`.

    Batch size is bounded. `residents` is replicated to every batch, so it must be bounded per cell.
    """
    salt_counts = rows.groupBy("cell").agg(
        F.ceil(F.count("*") / _ROWS_PER_CALL).alias("shares")
    )
    salt = F.pmod(F.xxhash64("id"), "shares")
    salted = lookup_join(rows, salt_counts, ["cell"]).withColumn("share", salt)
    replicated = residents.join(salt_counts, "cell").select(
        F.col("cell").alias("of_cell"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("of_share"),
        F.col("id").alias("id"),
        F.col("vector").alias("vector"),
    )
    groups = _repartition_and_group(salted, "cell", "share").cogroup(
        _repartition_and_group(replicated, "of_cell", "of_share")
    )
    columns = rows.columns
    return groups.applyInArrow(
        lambda left, right: func(left.select(columns), right), schema
    )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    # Avoid AQE coalescing partitions by byte size, which is a poor proxy for a group's compute cost.
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Centre on a nearby point to avoid catastrophic cancellation between very close vectors.
    left, right = left - right[0], right - right[0]
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _replace(rows: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table({name: columns.get(name, rows[name]) for name in rows.column_names})


def _knn_radius_bound(
    rows: pa.Table, sq_distances: np.ndarray, k: int, scale: float = 1.0
) -> np.ndarray:
    """Upper-bound the k-th neighbour distance using the k + 1 nearest of any subset of points."""
    current_radius = rows["radius"].to_numpy()
    if sq_distances.shape[1] <= k:
        return current_radius
    return np.minimum(
        current_radius, scale * np.sqrt(np.partition(sq_distances, k, axis=1)[:, k])
    )


def _assign_to_nearest_pivot(
    rows: pa.Table, pivots: pa.Table, k: int, slack: float
) -> pa.Table:
    """Assign each row to the cell of its nearest pivot.

    Pivot distances also bound the search radius in case that cell is nearly empty. The other pivots
    lie in different cells, so the bound is scaled by `slack` to keep those from being pruned.
    """
    if not len(pivots):
        return rows
    sq_distances = _squared_distances(
        _to_vector_matrix(rows), _to_vector_matrix(pivots)
    )
    cells = pivots["id"].to_numpy()[sq_distances.argmin(axis=1)]
    return _replace(
        rows, cell=cells, radius=_knn_radius_bound(rows, sq_distances, k, slack)
    )


def _tighten_radius(rows: pa.Table, k: int) -> pa.Table:
    """Tighten each row's search radius using its own cell, then reset `cell` to the root."""
    sq_distances = _squared_distances(_to_vector_matrix(rows), _to_vector_matrix(rows))
    return _replace(
        rows,
        cell=np.zeros(len(rows), np.int64),
        radius=_knn_radius_bound(rows, sq_distances, k),
    )


def _replicate_to_nearby_cells(
    rows: pa.Table, pivots: pa.Table, slack: float
) -> pa.Table:
    """Replicate each row to every cell whose boundary with its nearest pivot's cell is in range."""
    if not len(pivots):
        return rows
    centres = _to_vector_matrix(pivots)
    sq_distances = _squared_distances(_to_vector_matrix(rows), centres)
    pivot_distances = (
        np.sqrt(_squared_distances(centres, centres))[sq_distances.argmin(axis=1)]
        + _ROUNDING_TOLERANCE
    )
    search_radius = rows["radius"].to_numpy()[:, None] / slack + _ROUNDING_TOLERANCE
    row_idx, pivot_idx = np.nonzero(
        sq_distances - sq_distances.min(axis=1)[:, None]
        <= 2 * pivot_distances * search_radius
    )
    return _replace(rows.take(row_idx), cell=pivots["id"].to_numpy()[pivot_idx])


def _search_cell(rows: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    """Find each row's nearest points in `residents` within its radius, excluding self-matches."""
    if not len(residents):
        return pa.table({})
    query_vectors = _to_vector_matrix(rows)
    cell_vectors = _to_vector_matrix(residents)
    num_candidates = min(k + 1, len(cell_vectors))
    nearest_idx = np.argpartition(
        _squared_distances(query_vectors, cell_vectors), num_candidates - 1, axis=1
    )[:, :num_candidates]
    distances = np.linalg.norm(
        query_vectors[:, None, :] - cell_vectors[nearest_idx], axis=2
    )
    ids = rows["id"].to_numpy()
    neighbours = residents["id"].to_numpy()[nearest_idx]
    in_radius = distances <= rows["radius"].to_numpy()[:, None] + _ROUNDING_TOLERANCE
    mask = in_radius & (neighbours != ids[:, None])
    return pa.table(
        {
            "id": ids[mask.nonzero()[0]],
            "neighbour": neighbours[mask],
            "distance": distances[mask],
        }
    )
