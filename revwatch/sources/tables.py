"""Parquet table I/O. Each table is a `NAME.parquet` file or directory in the data directory."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from revwatch.schemas import TABLES
from revwatch.sources import files

# Valid entries in a table directory: marker files, partition directories and Parquet files.
_TABLE_ENTRY = re.compile(r"[_.].*|.+=.*|.+\.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Ids stored as 32-bit integers are widened."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_at(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table that may be empty or partitioned, with its columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of `df` is at or under `path`."""
    qualified_path = files.qualify_path(df.sparkSession, path)
    return any(f"{file}/".startswith(f"{qualified_path}/") for file in df.inputFiles())


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that creates `_SUCCESS`, regardless of session config."""
    marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **marker_options
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether an `overwrite_writer` write to `path` was committed."""
    return files.exists(spark, f"{path}/_SUCCESS")


def replace_table(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored table.

    If `folder_per` is set, the output is partitioned by that column. The rebalance hint coalesces
    small partitions into few files and splits large partitions across many tasks.
    """
    _validate_overwrite_target(df.sparkSession, path)
    if folder_per is None:
        overwrite_writer(df).parquet(path)
    else:
        overwrite_writer(df.hint("rebalance", folder_per)).partitionBy(
            folder_per
        ).parquet(path)
    return read_table_at(df.sparkSession, path, df.schema)


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Guard against overwriting a path that is not a table, such as an entire data directory."""
    is_directory = not files.is_file(spark, path)
    for name in files.list_names(spark, path):
        is_other_table = is_directory and name.removesuffix(".parquet") in TABLES
        if is_other_table or not _TABLE_ENTRY.fullmatch(name):
            raise ValueError(
                f"{path} is not a table, so it won't be replaced: found {name}"
            )
