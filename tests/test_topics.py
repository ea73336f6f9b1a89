"""Message transport tests. Kafka tests use a fake Spark connector, so no broker is required."""

from datetime import UTC, datetime, timedelta

import pytest

from revwatch.functions.clock import micros_of
from revwatch.session import setting
from revwatch.sources.topics import (
    KafkaTopic,
    MessageFolder,
    Recording,
    open_source,
    open_topic,
    recording,
)
from revwatch.streaming.detection import start_detection
from revwatch.streaming.replay import split_deliveries_at
from tests.awkward import write_tables
from tests.compare import create_df, get_query_plan, collect_sorted_rows
from tests.folder_kafka import FolderKafka


class FakeTopic(KafkaTopic):
    connector = FolderKafka.name()


def test_transport_is_resolved_from_uri():
    assert open_topic("s3a://bucket/alerts/") == MessageFolder("s3a://bucket/alerts")
    assert open_source("/data/alerts.parquet") == Recording("/data/alerts.parquet")
    assert open_source(
        "kafka://a:9092,b:9092/alerts?maxOffsetsPerTrigger=5"
    ) == KafkaTopic("a:9092,b:9092", "alerts", {"maxOffsetsPerTrigger": "5"})
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://a:9092")


def test_kafka_starting_offsets_default_to_earliest_unless_overridden():
    topic = KafkaTopic("a:9092", "alerts")
    servers = {"kafka.bootstrap.servers": "a:9092"}
    assert topic.read_options() == servers | {
        "subscribe": "alerts",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == servers | {"topic": "alerts"}
    latest_offsets_topic = KafkaTopic("a:9092", "alerts", {"startingOffsets": "latest"})
    assert latest_offsets_topic.read_options()["startingOffsets"] == "latest"


def test_kafka_records_convert_to_and_from_messages(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    records = [("é".encode(), 1, 0, sent_at), (None, 0, 1, sent_at)]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    messages_df = KafkaTopic.as_messages(create_df(spark, records, schema))
    received_at = sent_at.replace(tzinfo=None)
    assert collect_sorted_rows(messages_df) == [
        (1, received_at, "é"),
        (65536, received_at, None),
    ]
    assert KafkaTopic.as_records(messages_df).columns == ["value"]


def test_detection_reads_from_and_writes_to_kafka(spark, tmp_path):
    spark.dataSource.register(FolderKafka)
    enriched_topic, alerts_topic = (
        FakeTopic(str(tmp_path), name) for name in ("enriched", "alerts")
    )
    alert = '{"speed":150,"rpm":7000,"gear":2,"color_name":"Crème","expected_gear":5}'
    enriched_topic.publish(
        create_df(spark, [(alert,), ("{}",), (None,)], "payload string").coalesce(1)
    )
    (query,) = start_detection(
        spark, enriched_topic, alerts_topic, f"{tmp_path}/checkpoint"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(alerts_topic.read(spark).select("payload")) == [(alert,)]


def test_folder_publish_appends_and_is_idempotent_for_named_batches(spark, tmp_path):
    folder = MessageFolder(str(tmp_path))
    message_df = create_df(spark, [("{}",)], "payload string")
    published = [
        folder.publish(message_df, batch_name)
        for batch_name in (None, None, "tick-1", "tick-1")
    ]
    assert published == [True, True, True, False]
    assert folder.read(spark).count() == 3


def test_replay_makes_committed_staged_batch_visible(spark, tmp_path):
    folder = MessageFolder(str(tmp_path))
    message_df = create_df(spark, [("{}",)], "payload string")
    message_df.write.text(f"{tmp_path}/_batches/tick-1")
    assert folder.read(spark).count() == 0
    assert not folder.publish(message_df, "tick-1")
    assert folder.read(spark).count() == 1


def test_message_ids_are_unique_and_stable_under_filtering(spark, tmp_path):
    for name in ("one", "two"):
        (tmp_path / name).write_text("a\nb\n" * 10)
    messages_df = MessageFolder(str(tmp_path)).read(spark)
    all_rows = collect_sorted_rows(messages_df)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert collect_sorted_rows(messages_df.filter("payload = 'b'")) == [
            row for row in all_rows if row[2] == "b"
        ]
    assert len({row[0] for row in all_rows}) == 40
    assert "Python" not in get_query_plan(messages_df.select("payload"))


def test_folder_publish_rejects_streaming_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="a stream writes"):
        MessageFolder(str(tmp_path)).publish(
            create_df(spark, [("{}",)], "payload string")
        )


def test_recording_is_replayed_in_arrival_order(spark, tmp_path):
    times = [datetime(2024, 1, 1) + timedelta(seconds=n) for n in range(12)]
    data_dir = write_tables(
        tmp_path, alert_messages=[(n, times[n], None) for n in (11, 3, 0, 4)]
    )
    boundaries_us = [micros_of(time) for time in times[1:]]
    sources = split_deliveries_at(
        spark, recording(data_dir, "alert_messages"), boundaries_us
    )
    assert [source.read(spark).count() for source in sources] == [
        1,
        1,
        1,
        2,
        *[3] * 7,
        4,
    ]
