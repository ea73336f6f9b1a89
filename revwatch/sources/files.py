"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from collections.abc import Callable
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, in the format Spark uses for input files."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.isFile(path)


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def make_folder(spark: SparkSession, uri: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.create(path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, uri: str) -> bytes | None:
    """Read a small file. Return None if it is missing or unreadable, e.g. during an overwrite."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return None
    with suppress(Py4JJavaError), closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())
    return None


def make_folder_with_cleanup(spark: SparkSession, uri: str) -> Callable[[], object]:
    """Create a directory and return a callback that deletes it (a no-op if it already existed)."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if file_system.exists(path):
        return lambda: None
    file_system.mkdirs(path)
    return lambda: file_system.delete(path, True)
