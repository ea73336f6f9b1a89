"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to Parquet and read back,
so no stage is recomputed even if executors are lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.llm.corpus import nest_rows, read_corpus, unnest_rows
from revwatch.llm.packing import tokenize_and_chunk, pack
from revwatch.llm.quality import apply_rules, calibrate_cutoffs
from revwatch.llm.simhash import drop_near_duplicates
from revwatch.llm.substrings import remove_duplicate_substrings
from revwatch.sources.workspace import materialize_step, temporary_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated per language on the `labels` table.

    Null and empty texts fail the base rules. Passing rows are not modified or deduplicated.
    """
    calibration = calibrate_cutoffs(docs, read_corpus(spark, sf_dir, "labels"))
    evaluated_df = apply_rules(
        nest_rows(docs, text=F.col("text"), lang=F.col("lang")), calibration
    )
    return unnest_rows(evaluated_df.filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans and recompute `n_chars` for the modified documents.

    Documents with all words removed are dropped. Unmodified documents are kept, even if empty.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("row")), window=35
    )
    is_unchanged = F.col("n_removed") == 0
    return unnest_rows(
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        text=F.col("text"),
        n_chars=F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields one chunk containing only the end token id. Use
    `assemble_sequences` to concatenate the chunks.
    """
    return pack(tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_steps(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize_step(final_stage(spark, docs, sf_dir))
