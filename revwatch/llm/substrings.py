"""Remove duplicate substrings from a corpus, using one FM-index per shard.

Matching every document against every shard would be quadratic, so the data is sharded by content:

1. Each window of words gets an anchor that identical windows share. Consecutive windows with the
   same anchor form a passage. Passages with a unique anchor cannot repeat and are filtered out.
2. The remaining passages are deduplicated with a count, so each is shuffled once, and sharded by
   anchor. For a hot anchor (too many distinct passages), each window is sharded by its own hash.
3. Each shard is indexed, and its passages are streamed through the index. Intervals whose matching
   statistics reach the window length are mapped back to the documents.

Hashes are only used to co-locate passages. The index compares the actual words.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.llm.corpus import (
    document_key,
    nest_rows,
    read_corpus,
    unnest_rows,
    to_utf8_bytes,
    words,
)
from revwatch.llm.passages import (
    anchored_passages,
    passage_texts,
    repeated_intervals,
    without_spans,
)
from revwatch.llm.tasks import map_groups, map_slices, slice_udf
from revwatch.operators.joins import lookup_join, salted_join
from revwatch.sources.workspace import Store, materialize_step, temporary_steps

WINDOW_WORDS = 35
PASSAGES_PER_ANCHOR = 4096

_DEDUP_RESULT_SCHEMA = (
    "text binary, n_words long, removed array<struct<first: int, end: int>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a single document. Adds
    `n_words`, `n_removed` and `removed`, the zero-based [`first`, `end`) spans of removed words.

    Texts with nothing to remove, including nulls, are unchanged. Otherwise, whitespace inside the
    retained segments is preserved, and whitespace before the first and after the last is dropped.
    Each input row yields one output row, even if its `doc_id` is null or not unique. Identical rows
    count as duplicates of each other.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    with temporary_steps(spark) as store:
        passages = _find_candidate_passages(docs, window, store)
        matches = _map_intervals_to_occurrences(
            passages,
            _find_duplicate_intervals(passages, window, passages_per_anchor, store),
        )
        spans = F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans")
        duplicate_spans = materialize_step(matches.groupBy("owner").agg(spans))

    dedup_result = slice_udf(spark, without_spans, _DEDUP_RESULT_SCHEMA)(
        F.struct(to_utf8_bytes("row.text").alias("text"), "spans")
    )
    removed = F.col("cut.removed")
    zero = F.lit(0).cast("long")
    docs_with_spans = nest_rows(docs, owner=document_key()).join(
        duplicate_spans, "owner", "left"
    )
    return unnest_rows(
        # explode() stops a downstream filter from evaluating the UDF a second time.
        docs_with_spans.withColumn("cut", F.explode(F.array(dedup_result))),
        text=F.when(F.col("row.text").isNotNull(), F.col("cut.text").cast("string")),
        n_words=F.col("cut.n_words"),
        n_removed=F.aggregate(
            removed, zero, lambda acc, span: acc + span["end"] - span["first"]
        ),
        removed=removed,
    )


def _find_candidate_passages(docs: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    The columns are `owner`, `start`, `anchor`, `words`, `digest` (a hash of `words`) and `copies`.
    """
    texts = docs.select(
        document_key().alias("owner"), to_utf8_bytes("text").alias("text")
    )
    location_schema = (
        f"owner {texts.schema['owner'].dataType.simpleString()}, start int"
    )
    with temporary_steps(docs.sparkSession) as temp_store:
        find_passages = partial(anchored_passages, window)
        passages = temp_store(
            map_slices(
                texts, find_passages, f"{location_schema}, length int, anchor long"
            )
        )
        repeated_anchors = temp_store(
            passages.groupBy("anchor").count().filter("count > 1").drop("count")
        )
        candidate_spans = temp_store(
            salted_join(
                passages, repeated_anchors, ["anchor"], "inner", spread=F.col("owner")
            )
            .groupBy("owner")
            .agg(F.collect_list(F.struct("start", "length", "anchor")).alias("wanted"))
            .withColumn("wanted", F.sort_array("wanted"))
        )
        candidate_schema = f"{location_schema}, anchor long, words binary"
        candidates = map_slices(
            texts.join(candidate_spans, "owner"), passage_texts, candidate_schema
        )
        return store(
            candidates.withColumns({"digest": F.xxhash64("words"), "copies": F.lit(1)})
        )


def _find_duplicate_intervals(
    passages: DataFrame, window: int, passages_per_anchor: int, store: Store
) -> DataFrame:
    """Return the duplicate intervals of each distinct passage, keyed by `anchor` and `digest`."""
    distinct_passages = store(_deduplicate_passages(passages))
    hot_anchors = store(
        distinct_passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > passages_per_anchor)
    )
    if hot_anchors.isEmpty():
        return _search_shards(distinct_passages, window)
    joined = lookup_join(distinct_passages, hot_anchors, ["anchor"])
    is_cold = F.col("count").isNull()
    windows = store(_explode_windows(joined.filter(~is_cold), window))
    hot_intervals = _map_intervals_to_occurrences(
        windows, _search_shards(_deduplicate_passages(windows), window)
    )
    cold_intervals = _search_shards(joined.filter(is_cold).drop("count"), window)
    return cold_intervals.unionByName(hot_intervals.select("owner.*", "first", "end"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy("anchor", "words").agg(F.sum("copies").alias("copies"))


def _search_shards(distinct_passages: DataFrame, window: int) -> DataFrame:
    return map_groups(
        distinct_passages.withColumn("digest", F.xxhash64("words")),
        "anchor",
        partial(repeated_intervals, window),
        "anchor long, digest long, first int, end int",
    )


def _explode_windows(distinct_passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one passage per window, with the source passage's key as `owner`."""
    owner = F.struct("anchor", F.xxhash64("words").alias("digest")).alias("owner")
    window_text = F.array_join(F.slice("words", F.col("start") + 1, window), " ").cast(
        "binary"
    )
    return (
        distinct_passages.select(
            owner, "copies", F.split(F.col("words").cast("string"), " ").alias("words")
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .withColumn("words", window_text)
        .withColumns(
            {
                "anchor": F.xxhash64("owner.anchor", "words"),
                "digest": F.xxhash64("words"),
            }
        )
    )


def _map_intervals_to_occurrences(
    passages: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Join intervals to every occurrence of their passage and offset them by its `start`."""
    occurrences = passages.select("owner", "start", "anchor", "digest")
    start = F.col("start")
    matches = salted_join(
        occurrences, intervals, ["anchor", "digest"], "inner", spread=F.col("owner")
    )
    return matches.select(
        "owner", *((start + F.col(bound)).alias(bound) for bound in ("first", "end"))
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    cleaned = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
