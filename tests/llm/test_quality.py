"""Tests for quality signals (against a Python reference) and cutoff calibration guarantees."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revwatch.llm.corpus import read_corpus
from revwatch.llm.quality import (
    QualityRule,
    apply_rules,
    binomial_cdf,
    calibrate_cutoffs,
    run_quality_rules,
)
from tests.compare import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_text_with_symbols(seed: int, symbol_ratio: float) -> str:
    return prose(seed, 100) + "#" * round(100 * symbol_ratio)


def test_edge_case_signals_match_reference_without_labels(spark):
    rng, passage = random.Random(1), prose(1, 15)
    texts = [
        "a a a",
        "a a a a",
        "a b\n \n \na b\na b \r\na b",
        prose(2, 49),
        prose(3, 50),
    ]
    texts += [
        f"{passage} {prose(4, filler_words)} {passage}" for filler_words in (29, 30)
    ]
    texts += ["".join(rng.choices("ab|  \n", k=rng.randrange(60))) for _ in range(200)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    docs = documents(
        spark, rows, "lang", "words", "triples", "cutoffs", "row", "n_words", "kept"
    )
    actual = apply_rules(
        docs, calibrate_cutoffs(docs, create_df(spark, [], LABELS))
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in SIGNALS)) for row in actual
    ) == Counter((doc_id, *reference_signals(text)) for doc_id, text in rows)
    assert all(row.kept is not row.base_failed for row in actual)
    assert {(row.words, row.triples, row.cutoffs, row.row) for row in actual} == {
        ("mine",) * 4
    }


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 200), (3, 200), (200, 200), (700, 16_000)]
    counts = create_df(spark, cases, "k long, n long")
    actual = collect_sorted_rows(
        counts.withColumn("p", binomial_cdf(F.col("k"), F.col("n"), 0.05))
    )
    for k, n, p in actual:
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert p == pytest.approx(float(exact), rel=1e-9)


def test_calibrates_cutoffs_per_stratum(spark):
    # Symbol ratios of the good documents. Each stratum also has 60 bad documents with ratio 0.3.
    good_ratios = {
        "prose": [0] * 200,
        None: [0] * 200,
        "rare": [0] * 20,
        "code": [0] * 180 + [0.4] * 20,
    }
    cases = [
        (lang, ratio, 1) for lang, ratios in good_ratios.items() for ratio in ratios
    ]
    cases += [
        (lang, ratio, 0) for lang in good_ratios for ratio in [0.3] * 60 + [1.5] * 5
    ]
    docs = create_df(
        spark,
        [
            (n, make_text_with_symbols(n, case[1]), case[0])
            for n, case in enumerate(cases)
        ],
        DOCS,
    )
    labels = [(n, case[2]) for n, case in enumerate(cases)]
    labels = create_df(spark, [*labels, *labels, (0, None), (None, 0)], LABELS)
    calibration = calibrate_cutoffs(docs.union(docs), labels)
    assert {
        row.stratum: (row.cutoffs, row.n_good) for row in calibration.collect()
    } == {
        "prose": ({"symbols": 0.25}, 200),
        None: ({"symbols": 0.25}, 200),
        "code": ({"symbols": 1.0}, 200),
    }
    held_out = [
        ("prose", 0.25),
        ("prose", 0.26),
        (None, 0.3),
        ("code", 0.3),
        ("rare", 3),
        ("new", 3),
    ]
    held_out = create_df(
        spark,
        [
            (n, make_text_with_symbols(n, ratio), lang)
            for n, (lang, ratio) in enumerate(held_out)
        ],
        DOCS,
    )
    rejected = apply_rules(held_out, calibration).filter("NOT kept")
    assert collect_sorted_rows(rejected.select("doc_id", "failed")) == [
        (1, ["symbols"]),
        (2, ["symbols"]),
    ]


@pytest.mark.parametrize(
    ("n_good", "strata", "certified"), [(59, 1, 1), (58, 1, 0), (59, 2, 0)]
)
def test_more_strata_require_more_labels(spark, n_good, strata, certified):
    # With no rejections among n good documents, the p-value is 0.95^n, below 0.05 for n >= 59.
    cases = [(str(lang), n > 0) for lang in range(strata) for n in range(n_good + 1)]
    docs = [
        (n, make_text_with_symbols(n, 3 - 3 * is_good), lang)
        for n, (lang, is_good) in enumerate(cases)
    ]
    labels = create_df(
        spark, [(n, int(is_good)) for n, (_, is_good) in enumerate(cases)], LABELS
    )
    rules = [QualityRule("symbols", "n_symbols", (100, 10))]
    assert (
        calibrate_cutoffs(create_df(spark, docs, DOCS), labels, rules=rules).count()
        == certified
    )


def test_empty_input(spark):
    docs = create_df(spark, [], DOCS)
    assert (
        apply_rules(
            docs, calibrate_cutoffs(docs, create_df(spark, [(1, 1)], LABELS))
        ).collect()
        == []
    )


def test_rejects_unlabelled_low_quality_sample_docs_without_udfs(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    result = run_quality_rules(spark, sample_dir)
    assert not any(
        keyword in get_query_plan(result)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )
    actual = sorted(result.collect())
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_signals(text)) for doc_id, text in rows
    ]
    labelled_ids = {
        row.doc_id for row in read_corpus(spark, sample_dir, "labels").collect()
    }
    rejected = [
        row
        for row in actual
        if not (row.kept or row.base_failed or row.doc_id in labelled_ids)
    ]
    assert rejected and all(row.n_symbols > row.n_words / 5 for row in rejected)
