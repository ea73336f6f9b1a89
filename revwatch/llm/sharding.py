"""Co-locate linked documents in evenly sized shards using balanced label propagation.

The method follows Ugander and Backstrom (WSDM 2013). Linked documents are first hash-partitioned.
In each pass, every node proposes a move to the shard with the most of its neighbours. Each
source-target shard pair gets a quota: the weight freed by moves in the opposite direction, plus a
share of the target's spare capacity. Moves with the highest gain are accepted first. Passes continue
while the edge cut shrinks.

Unlinked documents don't affect the edge cut, so they are assigned last to balance the shards.
Everything runs as built-in joins, aggregates and windows; only per-shard totals are collected.
"""

import logging
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.measures import Measure
from revwatch.llm.corpus import (
    hash_block,
    nest_rows,
    read_corpus,
    unnest_rows,
    to_utf8_bytes,
)
from revwatch.operators.joins import lookup_join, salted_join
from revwatch.operators.prefix import with_running_total
from revwatch.sources.workspace import Store, materialize_step, temporary_steps

SHARDS = 24
MAX_PASSES = 10
MIN_IMPROVEMENT = 0.02

_GAIN_CLASSES = 16

_log = logging.getLogger(__name__)


def build_edges_by_value(docs: DataFrame, column: str) -> DataFrame:
    """Link each `doc_id` to the smallest `doc_id` with the same non-null value in `column`."""
    members = docs.select(F.col("doc_id").alias("source"), F.col(column).alias("value"))
    groups = members.groupBy("value").agg(
        F.min("source").alias("target"), F.count("*").alias("n")
    )
    edges = salted_join(
        members, groups.filter("n > 1"), ["value"], "inner", spread=F.col("source")
    )
    return edges.select("source", "target").filter("source != target")


def assign_shards(
    docs: DataFrame,
    edges: DataFrame,
    shards: int = SHARDS,
    weight: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add `shard` and a consecutive `slot` within it, so few `source`-`target` edges cross shards.

    A shard's sum of the integer column `weight` is usually within one average row weight of the
    mean, and always within that plus the maximum row weight. Without a weight, shard row counts
    differ by at most one. Balance takes priority: a linked group that doesn't fit is split.

    Null and negative weights count as zero. Edges are undirected and deduplicated; self-loops and
    edges with a null or unknown endpoint are ignored. Rows sharing a `doc_id` move together, but
    each gets its own slot. Row hashes break ties, so the result is independent of input order.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_weight = F.greatest(F.col(weight) if weight else F.lit(1), F.lit(0)).cast(
        "long"
    )
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    with temporary_steps(docs.sparkSession) as store:
        weighted_docs = store(
            nest_rows(docs, node=F.col("doc_id"), weight=row_weight, lot=row_hash)
        )
        total_weight, mean_weight = (
            weighted_docs.agg(F.sum("weight"), F.avg("weight")).fillna(0).first()
        )
        capacities = [
            total_weight * (i + 1) // shards - total_weight * i // shards
            for i in range(shards)
        ]
        labels = _propagate_labels(
            weighted_docs,
            store(_symmetrize_edges(edges)),
            capacities,
            max_passes,
            store,
        )
        assigned = _enforce_capacity(weighted_docs, labels, capacities, store)
        # Assign heavy rows first so that lighter rows can correct the remaining imbalance.
        for row_filter in (F.col("weight") > mean_weight, F.lit(True)):
            assigned = _assign_remaining_rows(assigned, row_filter, capacities, store)
        with_offsets = _with_offset(assigned, F.lit(1), by=["shard"])
        return materialize_step(
            unnest_rows(with_offsets, shard=F.col("shard"), slot=F.col("offset"))
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = edges.filter("source != target").selectExpr(
        "source AS node", "target AS neighbour"
    )
    return directed_edges.union(directed_edges.select("neighbour", "node")).distinct()


def _propagate_labels(
    weighted_docs: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    max_passes: int,
    store: Store,
) -> DataFrame:
    """Return the best `shard` found for each linked `node` and its neighbour count there (`inside`)."""
    labels = (
        weighted_docs.groupBy("node")
        .agg(F.sum("weight").alias("weight"))
        .join(edges.select("node").distinct(), "node")
        .withColumn(
            "shard", F.pmod(F.xxhash64("node"), F.lit(len(capacities))).cast("int")
        )
    )
    proposals = store(_propose_moves(store(labels), edges, 0))
    cut_size = _count_cut_edges(proposals)
    for pass_number in range(1, max_passes + 1):
        if not cut_size:
            break
        next_proposals = store(
            _propose_moves(
                store(_apply_moves(proposals, capacities, store)), edges, pass_number
            )
        )
        cut_before = cut_size
        cut_after = _count_cut_edges(next_proposals)
        _log.info(
            "pass %d: %d links are cut, %d before", pass_number, cut_after, cut_before
        )
        if cut_after < cut_before:
            proposals, cut_size = next_proposals, cut_after
        if cut_after > cut_before * (1 - MIN_IMPROVEMENT):
            break
    return proposals.select("node", "shard", "inside")


def _count_cut_edges(proposals: DataFrame) -> int:
    return (
        proposals.agg(F.sum(F.col("degree") - F.col("inside"))).first()[0] or 0
    ) // 2


def _propose_moves(labels: DataFrame, edges: DataFrame, pass_number: int) -> DataFrame:
    """Return each node's proposed `target` shard (its own if it stays) and `gain` in uncut edges.

    A node ordered before all its neighbours stays, so two neighbours can't swap indefinitely. Pass 0
    orders by id, which co-locates a star graph in one step; later passes order by a per-pass hash.
    """

    def get_sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(node_col, F.lit(pass_number)) if pass_number else F.col(node_col)
        )

    neighbour_labels = labels.selectExpr("node AS neighbour", "shard AS target")
    can_move = F.bool_or(get_sort_key("neighbour") < get_sort_key("node"))
    neighbour_counts = (
        salted_join(
            edges, neighbour_labels, ["neighbour"], "inner", spread=F.col("node")
        )
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), can_move.alias("follows"))
    )
    is_current_shard = F.col("target") == F.col("shard")
    gain = F.col("best.votes") - F.col("inside")
    preference = F.struct(
        "votes", is_current_shard, F.xxhash64("node", "target"), "target"
    )
    return (
        labels.join(neighbour_counts, "node")
        .groupBy("node", "weight", "shard")
        .agg(
            F.max(preference).alias("best"),
            F.sum("votes").alias("degree"),
            F.sum(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
                "inside"
            ),
            F.bool_or("follows").alias("follows"),
        )
        .withColumns(
            {"gain": gain, "target": F.expr("if(follows, best.target, shard)")}
        )
        .drop("best", "follows")
    )


def _compute_move_quotas(move_totals: DataFrame, capacities: list[int]) -> DataFrame:
    """Compute the weight quota per `shard`-`target` pair from the requested weight (`wanted`)."""
    loads = move_totals.groupBy(F.col("shard").alias("target")).agg(
        F.sum("wanted").alias("load")
    )
    spare_capacity = F.greatest(
        F.lit(capacities)[F.col("target")] - F.coalesce("load", F.lit(0)), F.lit(0)
    )
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swapped_weight = F.when(
        F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
    ).otherwise(0)
    remaining_weight = F.col("wanted") - F.col("swapped")
    share = F.try_divide(
        remaining_weight, F.sum(remaining_weight).over(Window.partitionBy("target"))
    )
    quota = F.col("swapped") + F.coalesce(share * spare_capacity, F.lit(0))
    return (
        move_totals.filter("shard != target")
        .withColumn("swapped", swapped_weight)
        .join(loads, "target", "left")
        .select("shard", "target", quota.alias("quota"))
    )


def _apply_moves(
    proposals: DataFrame, capacities: list[int], store: Store
) -> DataFrame:
    move_keys = ["shard", "target"]
    move_totals = proposals.groupBy(move_keys).agg(F.sum("weight").alias("wanted"))
    moves = proposals.filter("shard != target").withColumn("lot", F.xxhash64("node"))
    ranked_moves = _with_offset(
        moves, F.col("weight"), move_keys, -F.least("gain", F.lit(_GAIN_CLASSES))
    )
    updated = lookup_join(
        ranked_moves, store(_compute_move_quotas(move_totals, capacities)), move_keys
    ).withColumn("shard", F.expr("if(offset + weight / 2 <= quota, target, shard)"))
    label_columns = ["node", "weight", "shard"]
    return (
        proposals.filter("shard = target")
        .select(label_columns)
        .unionByName(updated.select(label_columns))
    )


def _enforce_capacity(
    weighted_docs: DataFrame, labels: DataFrame, capacities: list[int], store: Store
) -> DataFrame:
    """Set `shard` on linked rows and unassign overflow, starting with rows with no neighbour there."""
    labelled = store(salted_join(weighted_docs, labels, ["node"], spread=F.col("lot")))
    shard = F.col("shard")
    weight = F.col("weight")
    offset = F.col("offset")
    is_isolated_in_shard = F.col("inside") == 0
    with_offsets = _with_offset(
        labelled.filter(shard.isNotNull()), weight, ["shard"], is_isolated_in_shard
    )
    capped = with_offsets.withColumn(
        "shard", F.when(offset + weight <= F.lit(capacities)[shard], shard)
    )
    return store(capped.drop("offset").unionByName(labelled.filter(shard.isNull())))


def _assign_remaining_rows(
    df: DataFrame, row_filter: Column, capacities: list[int], store: Store
) -> DataFrame:
    """Assign unassigned rows matching `row_filter` to the least loaded shards by water-filling."""
    shard, weight = F.col("shard"), F.col("weight")
    loads = dict(
        df.filter(shard.isNotNull() | row_filter)
        .groupBy("shard")
        .sum("weight")
        .collect()
    )
    if None not in loads:
        return df

    def get_allocations(headroom: int) -> list[int]:
        return [
            max(capacity - loads.get(i, 0) - headroom, 0)
            for i, capacity in enumerate(capacities)
        ]

    headroom = bisect_left(
        range(max(capacities)),
        True,
        key=lambda n: sum(get_allocations(n)) <= loads[None],
    )
    boundaries = list(accumulate(get_allocations(headroom)[:-1]))
    midpoint = F.col("offset") + F.shiftright(weight, 1)
    should_assign = shard.isNull() & row_filter
    assigned = _with_offset(df.filter(should_assign), weight)
    assigned = assigned.withColumn("shard", _bucket_index(midpoint, boundaries)).drop(
        "offset"
    )
    return store(df.filter(~should_assign).unionByName(assigned))


def _bucket_index(position: Column, boundaries: list[int]) -> Column:
    """Count the ascending `boundaries` at or below `position` using binary search."""
    boundary_array = F.lit(boundaries).cast("array<long>")
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) <= position, acc + step
        ).otherwise(acc),
    )


def _with_offset(
    df: DataFrame,
    amount: Column,
    by: list[str] | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount` ordered by `rank`, then the `lot` hash."""
    block = hash_block("lot") if rank is None else F.struct(rank, hash_block("lot"))
    with_offsets = with_running_total(
        df,
        "offset",
        Measure(F.sum, amount),
        by=by or (),
        block=block,
        order=F.col("lot"),
    )
    return with_offsets.fillna({"offset": 0})


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new path as Parquet, partitioned by shard.

    `assignments` comes from `assign_shards`, which is best run on just the ids and weights. Rows
    sharing an id go to that id's lowest shard, and unassigned rows go to the null partition.
    """
    doc_shards = assignments.groupBy("doc_id").agg(F.min("shard").alias("shard"))
    sharded_docs = lookup_join(
        docs.drop("shard"), doc_shards, ["doc_id"], match_nulls=True
    )
    sharded_docs.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating duplicate texts."""
    text_bytes = to_utf8_bytes("text")
    doc_metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.md5(text_bytes)).alias("digest"),
    )
    with temporary_steps(spark) as store:
        docs = store(doc_metadata)
        edges = build_edges_by_value(docs, "digest")
        assignments = assign_shards(docs.drop("digest"), edges, weight="size")
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
