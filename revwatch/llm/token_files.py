"""Write a corpus as bit-packed token files in `doc_id` order, and read them back.

Executors write the files directly, each under a unique name. Spark then commits an ordered manifest
of the files from successful task attempts. A failed or retried task therefore leaves at most an
orphaned file, which readers ignore. The output folder must be accessible to Arrow from every
executor: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.measures import Measure
from revwatch.llm.corpus import read_corpus, to_utf8_bytes
from revwatch.llm.tasks import SLICE_BYTES, ship_package, slice_batches
from revwatch.llm.token_format import TokenReader, TokenWriter, id_bit_width
from revwatch.llm.tokenizing import (
    ID,
    broadcast_tokenizer,
    library_encoder,
    load_tokenizer,
)
from revwatch.operators.prefix import with_running_total
from revwatch.session import shuffle_partitions
from revwatch.sources import files
from revwatch.sources.workspace import scratch_path, temporary_steps

END_ID = 1
FILE_TOKENS = 1 << 26


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write the token ids of each `text`, followed by `end_id`, and return the manifest.

    The manifest lists each `file` with its `n_documents`, `n_tokens` and global token offset,
    `start`. Files roll over soon after reaching `file_tokens`, and no document spans two files.
    A null or empty text is written as just `end_id`. Null `doc_id`s sort first, and rows that share
    a `doc_id` are all written, ordered by text hash. Other columns are not stored.

    Raises `FileExistsError` if `folder` is not empty.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    ship_package(spark)
    definition = broadcast_tokenizer(spark, tokenizer_path)
    width = id_bit_width(
        max(end_id, *load_tokenizer(definition.value).get_vocab().values())
    )
    uri = files.qualify_path(spark, folder)
    write_partition = partial(
        _write_partition, uri, definition, width, end_id, file_tokens
    )
    written_files = (
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(
            write_partition,
            "part int, number int, file string, n_documents long, n_tokens long",
        )
    )
    with temporary_steps(spark) as store:
        token_count = Measure(F.sum, F.col("n_tokens"))
        manifest = with_running_total(
            store(written_files),
            "start",
            token_count,
            block=F.col("part"),
            order=F.col("number"),
        )
        manifest.drop("part", "number").fillna({"start": 0}).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{folder}/{file_name}"))


def _write_partition(
    folder: str,
    definition: Broadcast,
    width: int,
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    end_marker = end_id.to_bytes(ID.itemsize, "little")
    slices = slice_batches(batches)
    for file_index, first_slice in enumerate(slices):
        file_name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.bin"
        file_system, path = _resolve_path(folder, file_name)
        with file_system.open_output_stream(path) as stream:
            writer = TokenWriter(stream, width)
            for docs in chain([first_slice], slices):
                encoded = library_encoder(definition.value)(docs["text"].to_pylist())
                lengths = [len(ids) // ID.itemsize + 1 for ids in encoded]
                ids = np.frombuffer(end_marker.join([*encoded, b""]), ID)
                writer.append(docs["doc_id"].to_pylist(), lengths, ids)
                if writer.n_tokens >= file_tokens:
                    break
            n_documents = writer.finish()
        entry = {
            "part": np.int32(partition_id),
            "number": np.int32(file_index),
            "file": file_name,
        }
        counts = {"n_documents": n_documents, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist([entry | counts])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and `token_ids`.

    `start` is the document's global token offset. The checksum is computed over the unpacked ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    return (
        read_manifest(spark, folder)
        .repartition(shuffle_partitions(spark), "file")
        .mapInArrow(
            partial(_read_files, files.qualify_path(spark, folder)),
            "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<int>",
        )
    )


def _read_files(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        file_system, path = _resolve_path(folder, entry["file"])
        with file_system.open_input_file(path) as stream:
            reader = TokenReader(stream)
            slice_ids = reader.bounds[:-1] // (SLICE_BYTES // ID.itemsize)
            slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start_doc, end_doc in pairwise([*slice_starts, len(slice_ids)]):
                yield _documents(reader, start_doc, end_doc, entry["start"])


def _documents(
    reader: TokenReader, start_doc: int, end_doc: int, file_start: int
) -> pa.RecordBatch:
    bounds = reader.bounds[start_doc : end_doc + 1]
    ids = reader.read(bounds[0], bounds[-1])
    offsets = bounds - bounds[0]
    return pa.record_batch(
        {
            "doc_id": pa.array(reader.doc_ids[start_doc:end_doc]),
            "start": file_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
            ],
            "token_ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
        }
    )


def run_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return per-document metadata."""
    folder = output or scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).drop("token_ids")
