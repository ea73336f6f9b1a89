"""Corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality long",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BLOCKS = 4096


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of `CORPUS_TABLES`, widening numeric types and dropping columns not in its schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    # Nullable fields match the schema of a persisted key. A cast would cause an extra shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id").alias("doc_id"), text_hash.alias("text_hash"))


def hash_block(*columns: Column | str) -> Column:
    """Assign a uniformly distributed hash bucket, for running totals with no required order."""
    return F.pmod(F.hash(*columns), F.lit(_HASH_BLOCKS))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct so its fields cannot collide with temporary columns."""
    temp_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *temp_columns)


def unnest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `nest_rows`, adding or replacing fields with `columns`."""
    new_columns = {name: column.alias(name) for name, column in columns.items()}
    fields = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.fieldNames()
    ]
    return df.select(*fields, *new_columns.values())
