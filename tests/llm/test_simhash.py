"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revwatch.llm.corpus import read_corpus
from revwatch.llm.covering import anchor_moves, find_near_duplicate_edges
from revwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    run_simhash_groups,
)
from revwatch.sources.workspace import temporary_steps
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            components |= dict.fromkeys(
                merged := components[source] | components[target], merged
            )
    return components


def reference_groups(fingerprints, max_distance: int = 3) -> dict:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, pairs)


def expected_rows(rows: list[tuple]) -> Counter:
    fingerprinted_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = reference_groups({value for _, value in fingerprinted_rows})
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprinted_rows if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprinted_rows
    )


def test_covering_code_gives_each_block_one_nearest_anchor():
    excess = anchor_moves(3)["excess"].to_pylist()
    assert len(excess) == 2048 and {moves.count(0) for moves in excess} == {1}
    assert round(np.mean([len(moves) for moves in excess])) == 71


@pytest.mark.parametrize(("distance", "anchor_size"), [(3, 10_000), (3, 20), (1, 4)])
def test_anchor_splitting_preserves_connected_components(spark, distance, anchor_size):
    rng, values = random.Random(distance), set()

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(40):
        value = rng.getrandbits(64)
        values.update(
            value := flip_random_bits(value, distance + rng.choice((0, 0, 1)))
            for _ in range(8)
        )
    values.update(flip_random_bits(0, rng.randrange(6)) for _ in range(200))
    signed = [value - 2**64 * (value >> 63) for value in values]
    fingerprints = create_df(spark, [(value,) for value in signed], "fingerprint long")
    with temporary_steps(spark) as store:
        edges = (
            find_near_duplicate_edges(fingerprints, distance, store, anchor_size)
            .distinct()
            .collect()
        )
    assert find_connected_components(signed, edges) == reference_groups(
        signed, distance
    )


def make_near_duplicates() -> list[tuple]:
    text = prose(1, 3000)
    return [
        (9, text),
        (3, text.upper()),
        (5, f"{text} more"),
        (None, f"also {text}"),
        (4, text),
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicates()]
    actual = find_near_duplicate_groups(
        documents(spark, rows, "fingerprint", "key")
    ).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned) == expected_rows(rows)
    assert {row.doc_id for row in actual if row.component_id == 4} >= {4, 5, 9, None}


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(7, "a b c"), (7, "a b c"), (None, "A b c"), (None, "x y z")]
    rows += [(2, None), (2, ""), (3, " ")]
    deduplicated = drop_near_duplicates(documents(spark, rows, "key", "copy")).collect()
    assert Counter(
        (row.doc_id, row.text or "", *row[2:]) for row in deduplicated
    ) == Counter(
        (*row, "mine", "mine") for row in [(7, "a b c"), (None, "x y z"), (2, "")]
    )


def test_many_exact_duplicates_form_one_group(spark):
    text = F.when(
        F.col("id") % 3 == 0, F.sha2(F.col("id").cast("string"), 256)
    ).otherwise("copy")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sizes = Counter(
        row.component_id for row in find_near_duplicate_groups(docs).collect()
    )
    assert sizes[1] == 2000 and len(sizes) == 1001


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(run_simhash_groups(spark, small_dir)) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_rows(rows)
    ]
