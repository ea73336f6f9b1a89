"""A file-backed fake of Spark's Kafka connector that uses its option and column names.

The bootstrap servers option is a directory, and each topic is a file in it, one record per line.
"""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_records(log_path: Path) -> list[tuple]:
    values = map(json.loads, log_path.read_text().splitlines())
    now = datetime.now(UTC)
    return [
        (value and value.encode(), 0, offset, now)
        for offset, value in enumerate(values)
    ]


class _Reader(DataSourceReader):
    def __init__(self, log_path: Path):
        self.log = log_path

    def read(self, partition):
        return iter(_read_records(self.log))


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, log_path: Path):
        self.log = log_path

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = _read_records(self.log)
        return iter(records[start["offset"] :]), {"offset": len(records)}


class _Writer(DataSourceWriter):
    def __init__(self, log_path: Path):
        self.log = log_path

    def write(self, iterator):
        with self.log.open("a") as log_file:
            log_file.writelines(json.dumps(row.value) + "\n" for row in iterator)
        return WriterCommitMessage()


class _StreamWriter(DataSourceStreamWriter):
    def __init__(self, log_path: Path):
        self.log = log_path

    def write(self, iterator):
        return _Writer(self.log).write(iterator)


class FolderKafka(DataSource):
    @classmethod
    def name(cls):
        return "folder-kafka"

    def _log(self, topic_option: str) -> Path:
        return Path(self.options["kafka.bootstrap.servers"], self.options[topic_option])

    def schema(self):
        return "value binary, partition int, offset long, timestamp timestamp"

    def reader(self, schema):
        return _Reader(self._log("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._log("subscribe"))

    def writer(self, schema, overwrite):
        return _Writer(self._log("topic"))

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self._log("topic"))
