"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from revwatch.llm.ball_tree import HIGHEST, LOWEST, TopKSearch
from revwatch.llm.corpus import read_corpus
from revwatch.llm.search import quantize, run_top_inner_products, search_top_k
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import run_named_query

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: max(LOWEST, min(sum(a * b for a, b in zip(query, vector)), HIGHEST))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def test_pruning_reduces_comparisons_without_changing_results():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (40, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 8)
    )
    ids = np.arange(len(points))
    baseline = TopKSearch(points[::100], ids[::100], np.full(40, LOWEST), 3)
    baseline.run(points, ids, leaf_size=16)
    warm_started = TopKSearch(points[::100], ids[::100], baseline.scores[:, -1], 3)
    warm_started.run(points, ids, leaf_size=16)

    vectors = dict(enumerate(points.tolist()))
    expected = reference_top_k({n: vectors[n] for n in range(0, 4000, 100)}, vectors, 3)
    assert (
        baseline.ids.ravel().tolist()
        == warm_started.ids.ravel().tolist()
        == [hit[2] for hit in expected]
    )
    assert warm_started.comparisons < baseline.comparisons < 40 * 4000 / 3


def test_breaks_ties_consistently_across_shards_and_blocks(spark):
    points = (
        np.random.default_rng(2).integers(-2, 3, (700, 3)).tolist() + [[2, 2, 2]] * 400
    )
    vectors = dict(enumerate(points, -500))
    df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = search_top_k(
        df.filter("vec_id % 10 = 0"), df, 5, shard_rows=300, block_rows=40
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert collect_sorted_rows(actual) == reference_top_k(queries, vectors, 5)


def test_search_handles_edge_cases(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [-5],
        4: [2**31 + 1, 1],
        5: [2**31 + 1, 2],
        6: [HIGHEST, LOWEST],
    }
    ignored_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (1, [1, 2]), (3, [7, 7])]
    df = create_df(
        spark, [*valid_vectors.items(), *ignored_rows], VECTORS_SCHEMA
    ).selectExpr("*", "'x' AS shard")
    assert collect_sorted_rows(search_top_k(df, df, 10)) == reference_top_k(
        valid_vectors, valid_vectors, 10
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [-0.001, 0.999, 3e38, None, math.nan, math.inf, -math.inf]
    df = create_df(spark, [(components,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [
        -1,
        255,
        HIGHEST,
        *[None] * 4,
    ]


def test_empty_vectors_or_queries(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        search_top_k(empty_df, single_row_df, 1).collect()
        == search_top_k(single_row_df, empty_df, 1).collect()
        == []
    )


@pytest.mark.usefixtures("no_broadcast")
def test_sample_matches_reference(spark, small_dir):
    rows = read_corpus(spark, small_dir, "embeddings").collect()
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    actual = collect_sorted_rows(run_top_inner_products(spark, small_dir))
    assert actual == reference_top_k(queries, vectors, 5)
    assert actual == run_named_query("top_inner_products", small_dir, "embeddings")
