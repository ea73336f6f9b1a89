"""Tests for sequence packing: valid placement, completeness and packing efficiency."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revwatch.llm.corpus import read_corpus
from revwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    run_sequence_packing,
)
from revwatch.llm.packing_plan import PackingScheme, linear_groups, plan_sequences
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import documents, reference_token_ids, make_edge_case_rows

PIECES_SCHEMA = "doc_id long, piece int, ids_crc32 long, length long"


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in (sequence, offset, length) rows; assert no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict[int, int], capacity: int, **options) -> int:
    placements, ranks = [], defaultdict(list)
    for slot in plan_sequences(histogram, capacity, **options):
        for index, rank in enumerate(range(slot.first_rank, slot.end_rank)):
            sequence_index, position = divmod(index, slot.per_sequence)
            offset = slot.first_offset + position * slot.length
            placements.append(
                (slot.first_sequence + sequence_index, offset, slot.length)
            )
            ranks[slot.length].append(rank)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    return count_sequences(placements, capacity)


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for (doc_id, _), ids in zip(rows, reference_token_ids(rows)):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces[
                doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    return pieces


def test_groups_have_equal_cardinality_and_round_up():
    assert linear_groups({9: 1, 8: 3, 7: 1, 6: 4}, groups=3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 7: 1, 6: 1},
        6: {6: 3},
    }


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups):
    count_planned_sequences(histogram, 60, schemes=[PackingScheme(1 / 8, num_groups)])


def test_plan_is_optimal_on_best_fit_worst_cases():
    assert count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900
    assert count_planned_sequences({42: 600, 29: 1200}, 100) == 600


def test_padding_overhead_is_negligible_for_typical_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(20_000)]
    assert (
        count_planned_sequences(Counter(lengths), 2048) <= 1.001 * sum(lengths) / 2048
    )


def test_plan_size_does_not_grow_with_corpus_size():
    slots = plan_sequences({length: 10**10 + length for length in range(1, 129)}, 128)
    assert len(slots) < 2000
    assert (
        sum(slot.end_rank - slot.first_rank for slot in slots)
        == 128 * 10**10 + 128 * 129 // 2
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_rows()
    pieces = tokenize_and_chunk(documents(spark, rows, "tokens", "piece"), 256)
    packed = pack(
        pieces.withColumns({"rank": F.lit("mine"), "offset": F.lit("old")}), 256
    ).cache()
    actual = packed.collect()
    assert Counter(row[:5] for row in actual) == expected_pieces(rows, 256)
    count_sequences([(row.sequence_id, row.offset, row.length) for row in actual], 256)
    tokens = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed).collect()
    }
    for row in actual:
        ids = tokens[row.sequence_id][4 * row.offset :][: 4 * row.length]
        assert zlib.crc32(ids) == row.ids_crc32
        assert row["rank"] == "mine"


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack(create_df(spark, [(1, 0, 0, length), (2, 0, 0, 10)], PIECES_SCHEMA), 10)


def test_empty_input(spark):
    assert pack(tokenize_and_chunk(documents(spark, []))).collect() == []


def test_packs_sample_within_two_sequences_of_lower_bound(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    )
    actual = run_sequence_packing(spark, small_dir).collect()
    assert Counter(row[:5] for row in actual) == expected_pieces(rows, 2048)
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert num_sequences <= sum(row.length for row in actual) / 2048 + 2
