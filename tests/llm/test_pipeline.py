"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from revwatch.llm.corpus import CORPUS_TABLES
from tests.compare import create_df
from tests.llm.corpora import prose
from tests.llm.test_packing import expected_pieces

PASSAGE, LONG = prose(1, 60), prose(2, 3000)
TEXTS = {
    1: prose(3, 80),
    2: "too short",
    3: None,
    4: LONG,
    5: f"{LONG} more",
    6: f"{prose(4, 70)}\n{PASSAGE}",
    7: f"{PASSAGE} {prose(5, 70)}",
    8: PASSAGE,
}


def table(spark, texts):
    rows = [(doc_id, text, None, None, text and len(text)) for doc_id, text in texts]
    return create_df(spark, rows, CORPUS_TABLES["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS.items()).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, [(1, 1)], CORPUS_TABLES["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packed_output_reflects_all_cleaning_stages(spark, data_dir):
    expected_docs = [(1, TEXTS[1]), (4, LONG), (6, prose(4, 70)), (7, prose(5, 70))]
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row[:5] for row in packed) == expected_pieces(expected_docs, 2048)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [None, 1, 1, 4, 5, 6, 7, 8]),
        ("simhash_near_dedup", [None, 1, 2, 3, 4, 6, 7, 8]),
        ("substring_dedup", [None, 2, 3, 5, 6, 7]),
    ],
)
def test_cleaning_stage_preserves_input_schema(spark, data_dir, stage, kept):
    extra_columns = [
        f"'mine' AS {name}" for name in ("row", "kept", "n_words", "n_removed", "key")
    ]
    texts = [*TEXTS.items(), (1, TEXTS[1]), (None, prose(6, 50))]
    docs = table(spark, texts).selectExpr("*", *extra_columns)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and Counter(
        row.doc_id for row in rows
    ) == Counter(kept)
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)
    assert {value for row in rows for value in row[5:]} == {"mine"}


def test_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, [], CORPUS_TABLES[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
