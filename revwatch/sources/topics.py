"""Message transports.

Every transport returns `message_id, received_at, payload` and writes a `payload` column, so a job
runs unchanged on Kafka, a directory of JSON Lines files or a Parquet recording.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revwatch.functions.clock import instant_to_ntz
from revwatch.schemas import MESSAGES
from revwatch.sources import files
from revwatch.sources.tables import is_committed, overwrite_writer, table_path

_KAFKA_PARTITION_BITS = 16


class Source(ABC):
    """A readable message source."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


class Topic(Source):
    """A message source that also supports publishing."""

    def prepare(self, spark: SparkSession) -> None:
        """Run any setup that readers need in order to start before the first message is sent."""

    @abstractmethod
    def publish(self, messages: DataFrame, once: str | None = None) -> bool:
        """Publish a batch from the executors and return whether it was sent.

        `once` is an idempotency key: transports that support it skip batches already published.
        """

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes an append-only stream."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic of unkeyed UTF-8 messages, with at-least-once writes.

    `options` are passed to Spark's connector, e.g. `maxOffsetsPerTrigger` or `kafka.*` security.
    """

    connector: ClassVar[str] = "kafka"

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert records to messages. Ids are unique per topic and increase within a partition."""
        return records.select(
            (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            instant_to_ntz(F.col("timestamp")).alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        return messages.select(F.col("payload").alias("value"))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.load(format=self.connector, **self.read_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format=self.connector, **self.read_options())
        )

    def publish(self, messages: DataFrame, once: str | None = None) -> bool:
        writer = self.as_records(messages).write.format(self.connector)
        writer.options(**self.write_options()).mode("append").save()
        return True

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = self.as_records(messages).writeStream.format(self.connector)
        return writer.options(**self.write_options())


@dataclass(frozen=True)
class MessageFolder(Topic):
    """A directory of UTF-8 text files with one message per line. Streaming writes are exactly-once.

    `received_at` is the file's modification time. `message_id` is a hash of the line's file and
    position, so duplicate lines get distinct ids. Ids are stable across reads unless Spark splits a
    large file differently.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader) -> DataFrame:
        lines = reader.options(recursiveFileLookup="true", **self.options).text(
            self.path
        )
        split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
        columns = (
            F.xxhash64(split_id, _line_number(split_id)),
            instant_to_ntz(F.col("_metadata.file_modification_time")),
            F.col("value"),
        )
        # Restoring a job's stored state requires these columns to be nullable, as in other sources.
        nullable_columns = (
            F.when(F.col("value").isNotNull(), column) for column in columns
        )
        return lines.select(*nullable_columns).toDF(*MESSAGES.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def prepare(self, spark: SparkSession) -> None:
        files.make_folder(spark, self.path)

    def publish(self, messages: DataFrame, once: str | None = None) -> bool:
        """Publish a batch. With `once`, commit to staging first; replays only move leftover files."""
        spark = messages.sparkSession
        payloads = messages.select("payload")
        if files.exists(spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"a stream writes to {self.path}, so other files would go unread"
            )
        if once is None:
            payloads.write.mode("append").text(self.path)
            return True
        staging_dir = f"{self.path}/_batches/{once}"
        if is_new := not is_committed(spark, staging_dir):
            overwrite_writer(payloads).text(staging_dir)
        for name in files.list_names(spark, staging_dir):
            if name.startswith("part-"):
                files.move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")
        return is_new

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


def _line_number(split_id: Column) -> Column:
    """Number the lines of each file split in read order, which Spark's text source can't do.

    Only the split id is sent to Python, and the UDF is pruned if a job doesn't use message ids.
    """

    def number_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, lines_seen = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            positions = np.arange(len(batch))
            split_starts = np.where(
                split_ids != np.roll(split_ids, 1), positions, -lines_seen
            )
            split_starts[0] = -lines_seen if split_ids[0] == current_split else 0
            line_numbers = positions - np.maximum.accumulate(split_starts)
            current_split = split_ids[-1]
            lines_seen = line_numbers[-1] + 1
            yield pa.array(line_numbers)

    # Mark the UDF as nondeterministic to block filter pushdown, so that it sees every line.
    return F.arrow_udf(number_lines, "long").asNondeterministic()(split_id)


@dataclass(frozen=True)
class Recording(Source):
    """Broker records stored as Parquet, with their original ids and arrival times."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader, path: str) -> DataFrame:
        reader = reader.schema(MESSAGES).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        if not files.is_file(spark, self.path):
            return self._load(spark.readStream, self.path)
        # The file stream source needs a directory or glob, so match a single file with a glob.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return self._load(spark.readStream, f"{parent_dir}{separator}{{{file_name}}}")


def recording(data_dir: str, name: str, **options: str) -> Recording:
    """Return the recording of a topic in a data directory."""
    return Recording(table_path(data_dir, name), options)


def open_topic(address: str) -> Topic:
    """Open a topic from `kafka://host:port[,host:port]/name` or a message directory path.

    Reader options go in the query string: `kafka://broker:9092/sensors?maxOffsetsPerTrigger=1000000`.
    """
    location, options = _split_options(address)
    if not location.startswith("kafka://"):
        return MessageFolder(location, options)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, name, options)


def open_source(address: str) -> Source:
    """Open a path ending in `.parquet` as a recording; otherwise delegate to `open_topic`."""
    location, options = _split_options(address)
    if location.endswith(".parquet") and not location.startswith("kafka://"):
        return Recording(location, options)
    return open_topic(address)


def _split_options(address: str) -> tuple[str, dict[str, str]]:
    location, _, query_string = address.partition("?")
    return location.rstrip("/"), dict(parse_qsl(query_string))
