"""Detect licences by the digest of their canonical form, using only built-in Spark expressions.

Normalisation follows the SPDX matching guidelines in ignoring case, whitespace, punctuation, list
numbers, copyright lines and equivalent spellings. Any other change, even to one word, produces a
different digest, so a modified licence never matches the original.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.llm.corpus import document_key, null_to_empty, read_corpus
from revwatch.llm.license_catalogue import LONG_TEXT_DIGESTS, catalogue_texts
from revwatch.operators.joins import lookup_join
from revwatch.sources.workspace import materialize_step

# Spelling variants (after punctuation is removed), mapped to their canonical spelling.
_EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# After any comment markers, a line may start with a copyright notice or a list number. A notice must
# have a symbol, year or placeholder, because a wrapped line can also start with "copyright".
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_YEAR = r"(?:\d{4}|[<\[{]y)"
_COPYRIGHT_NOTICE = rf"(?:copyright:?\h*+(?:\(c\)|©|{_YEAR})|©|\(c\)\h*+{_YEAR})[^\n]*+"
_RIGHTS_RESERVED = rf"\n{_LINE_PREFIX}all rights reserved"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h)"
_IGNORABLE_TEXT = rf"(?dm)^{_LINE_PREFIX}(?:{_COPYRIGHT_NOTICE}(?:{_RIGHTS_RESERVED})?|{_LIST_NUMBER})"
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"


def canonical_form(text: Column | str) -> Column:
    """Normalise text to the words that matter for licence matching, joined by single spaces."""
    stripped = F.regexp_replace(F.lower(null_to_empty(text)), _IGNORABLE_TEXT, "")
    expanded = F.replace(stripped, F.lit("&"), F.lit(" and "))
    normalized = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    for variant, canonical in _EQUIVALENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def canonical_digest(text: Column | str) -> Column:
    return F.sha2(canonical_form(text), 256)


def build_license_catalogue(texts_df: DataFrame) -> DataFrame:
    """Build a digest catalogue from `license` and `text` rows, such as the SPDX licence list."""
    return texts_df.select("license", canonical_digest("text").alias("digest"))


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in `license` and `digest` rows for common licences and their notices."""

    def pairs_to_dataframe(
        pairs: Iterable[tuple[str, str]], value_col: str
    ) -> DataFrame:
        pairs_array = F.from_json(
            F.lit(json.dumps(list(pairs))), "array<array<string>>"
        )
        pairs_df = spark.range(1).select(F.explode(pairs_array).alias("pair"))
        return pairs_df.selectExpr("pair[0] AS license", f"pair[1] AS {value_col}")

    text_digests_df = build_license_catalogue(
        pairs_to_dataframe(catalogue_texts(), "text")
    )
    return text_digests_df.unionByName(
        pairs_to_dataframe(LONG_TEXT_DIGESTS.items(), "digest")
    )


def scan_licenses(docs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Scan each row's `text` and return its `doc_id`, canonical `digest`, `license` and `notices`.

    `license` is the licence matching the full text, or null. If it is set, `notices` holds only that
    licence. Otherwise `notices` holds the sorted, distinct licences matching a full paragraph or line.

    Text with an empty canonical form, including null, never matches. If catalogue entries share a
    digest, the name that sorts first is used. Rows with null or duplicate ids each get a result row.
    Other columns are dropped, and the text is never shuffled.
    """
    lookup_df = materialize_step(
        catalogue_df.filter(F.col("digest") != canonical_digest(F.lit("")))
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
    text = null_to_empty("text")
    paragraphs = F.split(text, _BLANK_LINE)
    lines = F.split(text, "\n")
    segments = F.array_distinct(F.concat(F.array(text), paragraphs, lines))
    is_full_text = F.col("pos") == 0
    segment_digests_df = (
        docs_df.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(segments))
        .select("key", "pos", canonical_digest("col").alias("digest"))
    )
    full_text_match = F.max(F.when(is_full_text, F.struct("digest", "license")))
    return (
        lookup_join(segment_digests_df, lookup_df, ["digest"])
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy("key")
        .agg(
            full_text_match.alias("whole"),
            F.sort_array(F.collect_set("license")).alias("notices"),
            F.count_if(is_full_text).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("key.doc_id", "whole.*", "notices")
        .withColumn("notices", F.nvl2("license", F.array("license"), "notices"))
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and licence notices."""
    return scan_licenses(
        read_corpus(spark, data_dir, "documents"), load_builtin_catalogue(spark)
    )
