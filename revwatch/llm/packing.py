"""Bin-pack tokenised documents into training sequences, splitting only those over the capacity.

Spark builds a histogram of chunk lengths, `packing_plan` converts it into slots, and each chunk is
assigned a slot by its rank among chunks of the same length. One plan covers the whole corpus, so no
capacity is wasted at partition boundaries.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.measures import count_measure
from revwatch.llm.corpus import (
    hash_block,
    nest_rows,
    read_corpus,
    unnest_rows,
    to_utf8_bytes,
)
from revwatch.llm.packing_plan import Slot, plan_sequences
from revwatch.llm.tasks import slice_udf
from revwatch.llm.tokenizing import ID, broadcast_tokenizer, library_encoder
from revwatch.operators.prefix import with_running_total
from revwatch.sources.workspace import materialize_step

SEQUENCE_TOKENS = 2048
END_ID = 0


def tokenize_and_chunk(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (the chunk index), `start`, `length`, `ids_crc32` and `tokens` (token
    ids as little-endian uint32). Null or empty text produces one chunk containing only `eos_id`.
    Rows with null or duplicate ids are processed like any other. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    eos_bytes = eos_id.to_bytes(ID.itemsize, "little")

    def encode(texts: pa.Array) -> pa.Array:
        encoded = library_encoder(tokenizer_broadcast.value)(texts.to_pylist())
        return pa.array([token_ids + eos_bytes for token_ids in encoded], pa.binary())

    token_ids = slice_udf(docs_df.sparkSession, encode, "binary")(to_utf8_bytes("text"))
    chunk_index = F.col("piece")
    chunk_bytes = capacity * ID.itemsize
    last_chunk_index = F.floor((F.octet_length("tokens") - 1) / chunk_bytes).cast("int")
    return (
        docs_df.select("doc_id", token_ids.alias("tokens"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_chunk_index)))
        .withColumn(
            "tokens", F.substring("tokens", chunk_index * chunk_bytes + 1, chunk_bytes)
        )
        .select(
            "doc_id",
            "piece",
            (chunk_index.cast("long") * capacity).alias("start"),
            (F.octet_length("tokens") / ID.itemsize).cast("long").alias("length"),
            F.crc32("tokens").alias("ids_crc32"),
            "tokens",
        )
    )


def pack(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a `sequence_id` and an `offset`, leaving no gaps.

    Chunks of equal length are identified by `doc_id`, `piece` and `ids_crc32`; duplicate rows each
    get their own position. Raises `ValueError` if a `length` is null or outside 1 to `capacity`.
    """
    chunk_key = F.struct("doc_id", "piece", "ids_crc32")
    nested_df = nest_rows(
        materialize_step(chunks_df), length=F.col("length"), identity=chunk_key
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(nested_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots_df = _slots_to_dataframe(
        chunks_df.sparkSession, plan_sequences(histogram, capacity)
    )

    sort_key = F.col("identity")
    ranked_df = with_running_total(
        nested_df,
        "rank",
        count_measure(),
        by=["length"],
        block=hash_block(sort_key),
        order=sort_key,
    )
    rank = F.coalesce("rank", F.lit(0))
    per_sequence = F.col("per_sequence")
    rank_in_slot = rank - F.col("first_rank")
    return unnest_rows(
        ranked_df.join(F.broadcast(slots_df), "length").filter(
            (rank_in_slot >= 0) & (rank < F.col("end_rank"))
        ),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", rank_in_slot, per_sequence),
        offset=F.col("first_offset") + rank_in_slot % per_sequence * F.col("length"),
    )


def _slots_to_dataframe(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    schema = pa.schema(dict.fromkeys(Slot._fields, pa.int64()))
    return spark.createDataFrame(
        pa.Table.from_pylist([slot._asdict() for slot in slots], schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the unpadded `tokens` and the chunks' `doc_ids` and `lengths` per `sequence_id`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
    )
    sequence_tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            sequence_tokens.alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most 2,048 tokens."""
    return pack(
        tokenize_and_chunk(read_corpus(spark, data_dir, "documents")).drop("tokens")
    )
