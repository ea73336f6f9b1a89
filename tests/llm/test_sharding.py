"""Tests for sharding: balanced sizes, contiguous slots and few cross-shard edges."""

import random
import zlib
from collections import Counter, defaultdict

from revwatch.llm.corpus import read_corpus
from revwatch.llm.sharding import (
    assign_shards,
    build_edges_by_value,
    run_balanced_shards,
    write_shards,
)
from tests.compare import create_df, collect_sorted_rows

LINKS_SCHEMA = "source long, target long"


def assert_contiguous_slots(assignments: list) -> None:
    counts = Counter(row.shard for row in assignments)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(1)
    edges = [(n, rng.randrange(n % 40, 800, 40)) for n in range(800) for _ in range(4)]
    docs = spark.range(800).toDF("doc_id")
    assignments = assign_shards(
        docs, create_df(spark, edges, LINKS_SCHEMA), shards=4, max_passes=5
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert_contiguous_slots(assignments)
    assert Counter(shard_by_doc.values()) == dict.fromkeys(range(4), 200)
    # Hash partitioning would cut about 75% of the edges.
    assert (
        sum(shard_by_doc[source] != shard_by_doc[target] for source, target in edges)
        < len(edges) / 4
    )


def test_splits_skewed_group_across_shards(spark):
    docs = spark.range(603).selectExpr("id AS doc_id", "if(id % 3 = 0, -1, id) AS text")
    assignments = assign_shards(
        docs, build_edges_by_value(docs, "text"), shards=6
    ).collect()
    assert_contiguous_slots(assignments)
    assert (
        sorted(Counter(row.shard for row in assignments).values())
        == [100] * 3 + [101] * 3
    )
    assert (
        max(Counter(row.shard for row in assignments if row.text == -1).values()) >= 100
    )


def test_edge_case_assignments_are_independent_of_row_order(spark):
    rows = [
        (None, 5),
        (None, 5),
        (1, None),
        (1, 7),
        (2, -3),
        (3, 9),
        (3, 9),
        (4, 0),
        (5, 6),
    ]
    edges = create_df(spark, [(1, 3), (3, 1), (1, 1), (None, 2), (5, 99)], LINKS_SCHEMA)
    results = []
    for ordered_rows in (rows, rows[::-1]):
        docs = create_df(spark, ordered_rows, "doc_id long, weight long")
        docs = docs.selectExpr(
            "*", "'mine' AS node", "map(1, 2) AS lot", "'old' AS shard"
        )
        results.append(assign_shards(docs, edges, shards=2, weight="weight"))
    assignments = results[0].collect()
    assert_contiguous_slots(assignments)
    assert Counter(row[:3] for row in assignments) == Counter(
        (*row, "mine") for row in rows
    )
    assert (
        abs(sum(max(row.weight or 0, 0) for row in assignments if row.shard) - 41 / 2)
        <= 9
    )
    assert collect_sorted_rows(results[0].drop("lot")) == collect_sorted_rows(
        results[1].drop("lot")
    )


def test_writes_documents_partitioned_by_shard(spark, tmp_path):
    docs = create_df(
        spark, [(1, "a", 9), (None, "b", 9)], "doc_id long, text string, shard int"
    )
    assignments = create_df(spark, [(1, 0), (None, 1)], "doc_id long, shard int")
    write_shards(docs, assignments, f"{tmp_path}/shards")
    actual = [
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/shards/shard={n}"))
        for n in range(2)
    ]
    assert actual == [[(1, "a")], [(None, "b")]]


def test_empty_input(spark):
    assert (
        assign_shards(
            spark.range(0).toDF("doc_id"), create_df(spark, [], LINKS_SCHEMA), 1
        ).collect()
        == []
    )


def test_sample_shards_balance_bytes_and_colocate_most_duplicates(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assignments = run_balanced_shards(spark, sample_dir).collect()
    assert_contiguous_slots(assignments)
    assert sorted(row[:4] for row in assignments) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = Counter()
    shards_by_text = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].append(row.shard)
    avg_doc_size = shard_sizes.total() / len(assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) <= avg_doc_size
        for shard in range(24)
    )
    duplicate_shard_sets = [
        set(shards) for shards in shards_by_text.values() if len(shards) > 1
    ]
    assert (
        sum(len(shard_set) == 1 for shard_set in duplicate_shard_sets)
        >= 0.9 * len(duplicate_shard_sets)
        > 0
    )
