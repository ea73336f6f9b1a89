"""Tests for message serialization and timestamp handling. The malformed payloads are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revwatch.functions import clock
from revwatch.operators.messages import READING_FIELDS, decode, decode_typed, encode
from revwatch.sources.topics import MessageFolder
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.landing import validate_messages
from tests.awkward import INVALID_TIMESTAMPS
from tests.compare import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)

READING_SCHEMA = "event_id string, event_time timestamp_ntz, car_id int, speed int, rpm int, gear int"
ANY_INT = st.none() | st.integers(-(2**31), 2**31 - 1)
ANY_READING = st.tuples(
    st.none() | st.text(), st.none() | st.datetimes(), *[ANY_INT] * 4
)
EDGE_CASE_TIMESTAMPS = (
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
)


def test_decode_nulls_only_malformed_fields(spark):
    expected = {
        '{"rpm": 2, "speed": 1, "extra": {"speed": 9}}': (1, 2, False),
        '{"Speed": 1, "rpm": 2}': (None, 2, False),
        '{"speed": null, "rpm": 2}': (None, 2, False),
        '{"speed": "1", "rpm": 2}': (None, 2, True),
        '{"speed": 1.5, "rpm": 2}': (None, 2, True),
        '{"speed": 3000000000, "rpm": 2}': (None, 2, True),
        '{"speed": 1, "rpm": 2': (None, None, True),
        '[{"speed": 1, "rpm": 2}]': (None, None, True),
        "plain text": (None, None, True),
        "{}": (None, None, False),
        " ": (None, None, False),
        None: (None, None, False),
    }
    messages_df = create_df(
        spark, [(payload,) for payload in expected], "payload string"
    )
    decoded_df = decode(messages_df, ["speed", "rpm"], flag_corrupt=True)
    assert {payload: tuple(rest) for payload, *rest in decoded_df.collect()} == expected


def test_decode_preserves_numeric_literals_in_string_fields(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "-2E-7",
        "1e999",
        "17",
        "9" * 40,
        "0.12345678901234567891",
    ]
    expected = {
        f'{{"x": {{"event_id": 2.0}}, "event_id" : {n}, "rpm": 1}}': n for n in numbers
    }
    expected['{"event_id": "1.0", "rpm": 1}'] = "1.0"
    messages_df = create_df(
        spark, [(payload,) for payload in expected], "payload string"
    )
    decoded_df = decode(messages_df, ["event_id", "rpm"], flag_corrupt=True)
    assert collect_sorted_rows(decoded_df) == [
        (*pair, 1, False) for pair in sorted(expected.items())
    ]


def test_validation_rejects_trailing_text_after_json_object(spark):
    payload = '{"event_id":"a","event_time":"2024-01-01 00:00:00",'
    payload += '"car_id":1,"speed":1,"rpm":1,"gear":1}'
    expected = {"": "ok", " \n": "ok"} | dict.fromkeys(
        [" junk", payload, ",{}", "]"], "not_object"
    )
    messages_df = create_df(
        spark,
        [(payload + suffix, suffix) for suffix in expected],
        "payload string, end string",
    )
    assert (
        dict(validate_messages(messages_df).select("end", "verdict").collect())
        == expected
    )


def test_encoding_is_compact_and_lossless(spark):
    readings_df = create_df(
        spark,
        [
            ('é "x"/\\\n', datetime(2024, 1, 1, 0, 0, 7, 120000), 1, 2, 3, 4),
            ("", datetime(2024, 1, 1), None, -1, None, None),
            (None,) * 6,
        ],
        READING_SCHEMA,
    )
    messages_df = encode(readings_df, READING_FIELDS)
    assert collect_sorted_rows(messages_df) == [
        ('{"event_id":"","event_time":"2024-01-01 00:00:00","speed":-1}',),
        (
            r'{"event_id":"é \"x\"/\\\n","event_time":"2024-01-01 00:00:07.12",'
            '"car_id":1,"speed":2,"rpm":3,"gear":4}',
        ),
        ("{}",),
    ]
    assert_same_rows(
        decode_typed(messages_df, READING_FIELDS).drop("payload"), readings_df
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(ANY_READING, min_size=20, max_size=40))
def test_readings_round_trip_through_message_folder(spark, rows):
    readings_df = create_df(spark, rows, READING_SCHEMA)
    folder = MessageFolder(scratch_path(spark, "messages"))
    folder.publish(encode(readings_df, READING_FIELDS))
    decoded_df = decode_typed(folder.read(spark), READING_FIELDS)
    assert_same_rows(decoded_df.select(*READING_FIELDS), readings_df)


def test_filter_does_not_duplicate_json_parsing(spark):
    messages_df = spark.range(1).select(F.col("id").cast("string").alias("payload"))
    filtered_df = decode(messages_df, READING_FIELDS).filter(
        "speed > 1 AND rpm > 2 AND gear > 3"
    )
    assert get_query_plan(filtered_df).count("from_json") == 1


def test_parses_only_valid_wire_format_timestamps(spark):
    timestamp_strings = [*map(str, INVALID_TIMESTAMPS), *map(str, EDGE_CASE_TIMESTAMPS)]
    parsed_df = create_df(
        spark, [(text,) for text in timestamp_strings], "text string"
    ).select(clock.parse_payload_timestamp(F.col("text")))
    assert parsed_df.toArrow().column(0).to_pylist() == [
        *[None] * len(INVALID_TIMESTAMPS),
        *EDGE_CASE_TIMESTAMPS,
    ]


def test_timestamp_conversions_are_exact_in_any_session_time_zone(spark):
    time_col = F.col("time")
    converted_df = create_df(
        spark, [(ts,) for ts in EDGE_CASE_TIMESTAMPS], "time timestamp_ntz"
    ).select(
        clock.epoch_micros(time_col).alias("micros"),
        clock.instant_to_ntz(clock.ntz_to_instant(time_col)).alias("back"),
    )
    assert converted_df.toArrow().to_pylist() == [
        {"micros": clock.micros_of(ts), "back": ts} for ts in EDGE_CASE_TIMESTAMPS
    ]
