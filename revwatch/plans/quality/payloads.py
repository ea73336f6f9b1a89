"""Detect schema drift by profiling the fields present in each topic's payloads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.operators.messages import is_single_json_object
from revwatch.sources.tables import read_table

TOPICS = ("sensor_messages", "enriched_messages", "alert_messages")

# Maps the first four letters of a field's parsed Spark type to its JSON type.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "integer",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}


def _json_type(payload: Column, field_name: Column, value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    # Integers beyond 64 bits parse to the same types as fractions, so check the raw text.
    raw_text = F.from_json(payload, "map<string,string>")[field_name]
    numeric_type = F.when(raw_text.rlike(r"\A-?\d+\z"), "integer").otherwise("fraction")
    type_prefix = F.substring(F.schema_of_variant(value), 1, 4)
    return F.coalesce(
        F.when(field_name.isNull(), "unreadable"), type_map[type_prefix], numeric_type
    )


def payload_field_profile(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return message counts and first/last seen times per topic, top-level field and JSON type.

    A payload that isn't a single valid JSON object counts as `unreadable`, with a null field name.
    """
    tagged_messages = (
        messages.withColumn("topic", F.lit(name)) for name, messages in topics.items()
    )
    object_payload = F.when(is_single_json_object(F.col("payload")), F.col("payload"))
    fields = F.try_parse_json(object_payload).try_cast("map<string,variant>")
    json_type = _json_type(F.col("payload"), F.col("member_name"), F.col("value"))
    return (
        reduce(DataFrame.unionByName, tagged_messages)
        .withColumn("members", F.explode(F.array(fields)))
        .filter(F.col("members").isNull() | (F.size("members") > 0))
        .select("*", F.explode_outer("members").alias("member_name", "value"))
        .groupBy("topic", "member_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def run_payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields: JSON types, message counts and first/last seen times."""
    return payload_field_profile(
        {name: read_table(spark, data_dir, name) for name in TOPICS}
    )
