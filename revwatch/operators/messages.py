"""Serialize and deserialize JSON payloads in batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revwatch.functions.basics import is_true
from revwatch.functions.clock import parse_payload_timestamp
from revwatch.schemas import ENRICHED_PAYLOAD, READING_PAYLOAD

READING_FIELDS = tuple(READING_PAYLOAD.fieldNames())
ENRICHED_FIELDS = tuple(ENRICHED_PAYLOAD.fieldNames())

_CORRUPT_RECORD_COLUMN = "_unreadable_payload"

# Matches the parser's output when a string field holds a non-integer literal or negative zero.
_NORMALIZED_NUMBER = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|0|"?-?Infinity"?)\z'
_JSON_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def _parse_payload(payload: Column | str, schema: StructType | str) -> Column:
    return F.from_json(
        payload, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def payload_fields(schema: StructType | str) -> Column:
    """Return a `select` expression that expands the JSON in `payload` into one column per field.

    Using a generator ensures each payload is parsed once. With a plain projection, the optimizer
    would duplicate the parsing in every downstream filter.
    """
    return F.inline(F.array(_parse_payload("payload", schema)))


def is_single_json_object(payload: Column) -> Column:
    """Check that a payload is exactly one JSON object. `decode` ignores trailing content."""
    array_json = F.concat(F.lit("["), payload, F.lit(", 0]"))
    return is_true(payload.rlike(r"\A\s*\{") & (F.json_array_length(array_json) == 2))


def decode(
    messages: DataFrame, fields: Sequence[str], *, flag_corrupt: bool = False
) -> DataFrame:
    """Parse the given payload fields into columns without dropping or failing on bad messages.

    Missing or mistyped fields are null. All fields are null if the payload is not a complete JSON
    object. Numbers in string fields keep their original literal text.
    `flag_corrupt` adds a `corrupt` column that separates mistyped or malformed payloads from empty
    ones. Request only the fields you need, since the parser skips the rest.
    """
    schema = StructType([ENRICHED_PAYLOAD[name] for name in fields])
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if flag_corrupt:
        schema.add(StructField(_CORRUPT_RECORD_COLUMN, StringType()))
    decoded = messages.select("*", payload_fields(schema))
    if string_fields:
        decoded = _restore_number_literals(decoded, string_fields)
    if not flag_corrupt:
        return decoded
    return decoded.withColumn(
        "corrupt", F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    ).drop(_CORRUPT_RECORD_COLUMN)


def _restore_number_literals(
    decoded: DataFrame, string_fields: Sequence[str]
) -> DataFrame:
    """Undo number normalization (1.50 to 1.5) by quoting and reparsing only the matching values."""

    def restore_literal(name: str) -> Column:
        quoted = F.regexp_replace(
            "payload", rf'("{name}"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
        )
        reparsed = F.coalesce(F.get_json_object(quoted, f"$.{name}"), name)
        return F.when(F.col(name).rlike(_NORMALIZED_NUMBER), reparsed).otherwise(
            F.col(name)
        )

    return decoded.withColumns({name: restore_literal(name) for name in string_fields})


def decode_typed(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like `decode`, but also parse `event_time` once per row into a timestamp, null if invalid."""
    parsed = F.explode(F.array(parse_payload_timestamp(F.col("event_time"))))
    return decode(messages, fields).withColumn("event_time", parsed)


def encode(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize each row to a compact JSON `payload`, preserving field order and omitting nulls."""
    record = F.struct(*(_to_payload_value(name) for name in fields))
    return df.select(F.to_json(record, {"ignoreNullFields": "true"}).alias("payload"))


def _to_payload_value(name: str) -> Column:
    # Casting a timestamp to string keeps microseconds; the JSON writer truncates to milliseconds.
    is_string = ENRICHED_PAYLOAD[name].dataType == StringType()
    return F.col(name).cast("string").alias(name) if is_string else F.col(name)
