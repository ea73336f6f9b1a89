"""Extract the main text from web pages.

A text block classifier is first trained on weak labels from pages whose markup identifies article
and boilerplate regions. `page_labelling` then labels each page independently, without a shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.llm.corpus import read_corpus, to_utf8_bytes
from revwatch.llm.page_labelling import count_weak_labels, extract_main_blocks
from revwatch.llm.tasks import map_slices, slice_udf

SAMPLE_PAGES = 2000
# Weights for `extract_shape_features` without training data: long sentences count as content.
PRIOR_WEIGHTS = (-4.0, 0.9, 1.0, 0.5, -2.0)

_PRIOR_STRENGTH = 50.0
_NEWTON_STEPS = 50
_EXAMPLES_SCHEMA = pa.schema(
    {"features": pa.list_(pa.int32()), "content": pa.bool_(), "n": pa.int64()}
)


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> tuple[float, ...]:
    """Fit logistic regression weights on at most `sample_pages` distinct pages.

    The weights are regularised towards `PRIOR_WEIGHTS`.
    """
    page_hash = F.xxhash64("html")
    sample_df = (
        pages.select(to_utf8_bytes("html").alias("html"))
        .filter(F.pmod(page_hash, F.lit(max(pages.count(), 1))) < sample_pages)
        .distinct()
        .orderBy(page_hash)
        .limit(sample_pages)
    )
    examples_df = map_slices(
        sample_df,
        _extract_training_examples,
        "features array<int>, content boolean, n long",
    )
    # Safe to collect: the few discrete features produce at most 128 rows of counts.
    counts = sorted(examples_df.groupBy("features", "content").sum("n").collect())
    return _fit_logistic(*map(np.array, zip(*counts))) if counts else PRIOR_WEIGHTS


def _extract_training_examples(pages: pa.RecordBatch) -> pa.RecordBatch:
    rows = [
        {"features": features, "content": is_content, "n": count}
        for html in pages["html"].to_pylist()
        for (features, is_content), count in count_weak_labels(
            html.decode(errors="replace")
        ).items()
    ]
    return pa.RecordBatch.from_pylist(rows, _EXAMPLES_SCHEMA)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, np.abs(features @ step).max())
    return tuple(weights.tolist())


def _extract_main_text_batch(weights: Sequence[float], pages: pa.Array) -> pa.Array:
    page_blocks = (
        extract_main_blocks(html.decode(errors="replace"), weights)
        for html in pages.to_pylist()
    )
    return pa.array(["\n".join(blocks) for blocks in page_blocks], pa.string())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add `text` (the content blocks of the full `html`, one per line) and its length, `n_chars`.

    The text is empty for null, empty or boilerplate-only pages. Input without markup is treated as
    one block. Cost ties go to the labelling with less content. Rows are processed independently.
    """
    main_text_udf = slice_udf(
        pages.sparkSession, partial(_extract_main_text_batch, tuple(weights)), "string"
    )
    extracted_df = pages.withColumn("text", main_text_udf(to_utf8_bytes("html")))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, comments and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_classifier(pages))
    return extracted_df.select("page_id", "url", "text", "n_chars")
