"""Joins between a large, skewed fact table and a lookup table of unknown size."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from revwatch.session import shuffle_partitions
from revwatch.sources.workspace import cached, materialize, materialize_by_key

BROADCAST_LIMIT_SETTING = "spark.revwatch.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = "64m"

# Keys with at least this share of a sample are salted, so there are at most 200 of them.
HOT_KEY_SHARE = 0.005
HOT_KEY_SAMPLE_FRACTION = 0.05

_log = logging.getLogger(__name__)

_ROW_ID_COLUMNS = ("reading_id", "message_id")
_WORD_BYTES = 8
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30}


def get_broadcast_limit(spark: SparkSession) -> int:
    """Parse the configured broadcast limit (e.g. `64m`) into bytes. Negative means disabled."""
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT)
    size_match = re.fullmatch(r"(-?\d+)([kmg]?)b?", setting.lower())
    if not size_match:
        raise ValueError(
            f"{BROADCAST_LIMIT_SETTING} must be a size such as 64m, not {setting}"
        )
    return int(size_match[1]) * _UNITS[size_match[2]]


def _bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_size = sum(
            _bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_size = F.aggregate(
            value, zero, lambda acc, item: acc + _bytes(item, data_type.elementType)
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_size, F.lit(0)) + _WORD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the uncompressed size of `df` and check it against the broadcast limit."""
    limit = get_broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    size = df.agg(F.sum(_bytes(F.struct("*"), df.schema))).first()[0] or 0
    _log.info(
        "lookup of %s has %d bytes; the broadcast limit is %d", df.columns, size, limit
    )
    return size <= limit


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a left or inner equi-join that handles key skew in `facts`.

    If the measured size of `lookup` is within the broadcast limit, it is broadcast and `facts` is
    not shuffled. Otherwise, this falls back to `salted_join`.
    """
    if fits_broadcast(lookup):
        return _equi_join(facts, F.broadcast(lookup), keys, how, match_nulls)
    return salted_join(facts, lookup, keys, how, match_nulls=match_nulls)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    spread: Column | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys by `spread`, which should vary within each hot key.

    Hot keys are detected from a sample of `facts`. The sample only affects partitioning: the result
    matches a plain join regardless of which keys are detected.
    """
    is_hot = _is_hot_key(
        facts.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0), keys
    )
    spread = _default_salt_source(facts, keys) if spread is None else spread
    salted_facts, replicated_lookup = _with_salt(facts, lookup, is_hot, spread)
    return _equi_join(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, match_nulls
    ).drop("_salt")


class MaterializedLookup:
    """A lookup table that is materialized and measured once, then reused across micro-batches.

    A small table is broadcast. A large one is pre-partitioned by the join key, so no batch shuffles
    it. Hot keys are then detected per batch, and only their lookup rows are replicated per salt.
    """

    def __init__(self, lookup: DataFrame, key: str) -> None:
        self._keys = [key]
        self._rows = materialize(lookup)
        self._is_small = fits_broadcast(self._rows)
        if not self._is_small:
            self._rows = materialize_by_key(self._rows, self._keys)

    @contextmanager
    def joined_to(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield `batch` left joined to the lookup. Write the result inside the `with` block."""
        keys, lookup = self._keys, self._rows
        if self._is_small:
            yield _equi_join(batch, F.broadcast(lookup), keys)
            return
        with cached(batch):
            is_hot = _is_hot_key(batch, keys)
            salt_source = _default_salt_source(batch, keys)
            cold_joined = _equi_join(
                batch.filter(~is_hot), lookup.hint("shuffle_merge"), keys
            )
            hot_inputs = _with_salt(
                batch.filter(is_hot), lookup.filter(is_hot), F.lit(True), salt_source
            )
            yield cold_joined.union(
                _equi_join(*hot_inputs, [*keys, "_salt"]).drop("_salt")
            )


def _default_salt_source(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Choose a cheap salt source: row ids if present, else non-key numeric and datetime columns.

    The input partition id is the last resort, because it blocks predicate pushdown.
    """
    fixed_width_cols = [
        f.name
        for f in facts.schema
        if isinstance(f.dataType, NumericType | DatetimeType)
    ]
    non_key_cols = [name for name in fixed_width_cols if name not in keys]
    salt_cols = [
        name for name in non_key_cols if name in _ROW_ID_COLUMNS
    ] or non_key_cols
    return F.struct(*salt_cols) if salt_cols else F.spark_partition_id()


def _is_hot_key(sample: DataFrame, keys: Sequence[str]) -> Column:
    # Hash keys as strings so they match across types of different width. Null keys get a hash too.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    frequent_keys = sample.select(key_hash.alias("key")).freqItems(
        ["key"], HOT_KEY_SHARE
    )
    return key_hash.isin(frequent_keys.first()[0])


def _with_salt(
    facts: DataFrame, lookup: DataFrame, is_hot: Column, spread: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys across all shuffle partitions and replicate their lookup rows for each salt."""
    n_salts = shuffle_partitions(facts.sparkSession)
    fact_salt = F.when(
        is_hot, F.pmod(F.xxhash64(spread), F.lit(n_salts)).cast("int")
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated_lookup = lookup.withColumn("_salt", lookup_salt).hint("shuffle_merge")
    return facts.withColumn("_salt", fact_salt), replicated_lookup


def _equi_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
