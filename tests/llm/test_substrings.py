"""Tests for substring deduplication against a brute-force n-gram count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revwatch.llm.corpus import read_corpus
from revwatch.llm.fm_index import END, FMIndex
from revwatch.llm.substrings import remove_duplicate_substrings, run_substring_dedup
from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    run_named_query,
    split_words,
)

SEQUENCES = st.lists(
    st.tuples(st.text("abc", max_size=14), st.booleans()), min_size=1, max_size=6
)


def reference_substring_removal(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining text) for each row."""
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(w[start : start + window]) for start in range(len(w) - window + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def outcome(cleaned) -> Counter:
    rows = cleaned.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, st.integers(1, 4))
def test_matching_statistics(sequences, threshold):
    def count_occurrences(substring: str) -> int:
        return sum(
            1 + is_duplicated
            for s, is_duplicated in sequences
            for n in range(14)
            if s.startswith(substring, n)
        )

    expected = np.array(
        [
            sum(
                count_occurrences(sequence[start:end]) > 1
                for end in range(start + 1, len(sequence) + 1)
            )
            for sequence, _ in sequences
            for start in range(len(sequence) + 1)
        ]
    )
    text = np.array(
        [s for sequence, _ in sequences for s in (*map(" abc".index, sequence), END)]
    )
    index = FMIndex(text, np.array([is_duplicated for _, is_duplicated in sequences]))
    actual = index.matching_statistics(text, threshold)
    assert ((actual == expected) | ((actual == 0) & (expected < threshold))).all()


@pytest.mark.parametrize(
    ("window", "passages_per_anchor"), [(1, 4096), (9, 4096), (9, 2)]
)
def test_repetitive_random_texts_match_reference(spark, window, passages_per_anchor):
    rng = random.Random(window)
    rows = [
        (n, " ".join([*rng.choices("abc", k=rng.randrange(90)), f"w{n}"]))
        for n in range(80)
    ]
    cleaned = remove_duplicate_substrings(
        documents(spark, rows), window, passages_per_anchor
    )
    assert outcome(cleaned) == Counter(reference_substring_removal(rows, window))


def test_handles_edge_cases_and_passages_at_length_threshold(spark):
    at_threshold = prose(1, 35)
    below_threshold = prose(2, 34)
    repeated_in_doc = prose(3, 40)
    rows = [
        *make_edge_case_rows(),
        (1, f"A {at_threshold} B {below_threshold} C"),
        (2, f"D {below_threshold} E\n" + at_threshold.replace(" ", "\t \n")),
        (3, f"{repeated_in_doc} F {repeated_in_doc} G"),
        (4, "la " * 35),
        (5, "lo " * 36),
        (6, at_threshold.upper()),
    ]
    cleaned = remove_duplicate_substrings(
        documents(spark, rows, "owner", "row", "spans", "n_words")
    ).cache()
    assert outcome(cleaned) == Counter(reference_substring_removal(rows, 35))
    assert collect_sorted_rows(
        cleaned.filter("doc_id BETWEEN 1 AND 6").select("doc_id", "n_removed")
    ) == [*enumerate([35, 35, 80, 0, 36, 0], 1)]
    assert collect_sorted_rows(cleaned.select("owner", "row", "spans").distinct()) == [
        ("mine",) * 3
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\tb\nx y z  c \n d x y z\n"), (2, None), (3, " e  f\n")]
    cleaned = remove_duplicate_substrings(documents(spark, rows), window=3)
    assert collect_sorted_rows(cleaned.select("doc_id", "text", "removed")) == [
        (1, "a\tb\nc \n d", [(2, 5), (7, 10)]),
        (2, None, []),
        (3, " e  f\n", []),
    ]
    assert (
        get_query_plan(cleaned.filter("n_removed < n_words")).count(") ArrowEvalPython")
        == 1
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_sample_matches_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*counts, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *counts, remaining_text in reference_substring_removal(rows, 35)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert collect_sorted_rows(run_substring_dedup(spark, sample_dir)) == expected
    assert run_named_query("substring_dedup", sample_dir, "documents") == expected
