"""Streaming tests for incremental output, state eviction and recovery across micro-batches.

All messages, including the malformed ones, are synthetic test data.
"""

import json
import os
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from revwatch.schemas import MESSAGES
from revwatch.session import setting
from revwatch.sources.topics import MessageFolder, Recording
from revwatch.sources.workspace import shared_folder
from revwatch.streaming.chain import start_chain
from revwatch.streaming.cooldown import notification_table, start_alert_cooldown
from revwatch.streaming.counter import (
    Clock,
    start_counter,
    start_event_time_summary,
    summary_table,
)
from revwatch.streaming.dedup import start_alert_dedup
from revwatch.streaming.drives import read_all_drives, drive_table, start_drives
from revwatch.streaming.gauges import alert_rate_table, start_sliding_alert_rate
from revwatch.streaming.landing import (
    quarantine_table,
    valid_readings_table,
    start_alert_landing,
    start_quarantine,
)
from revwatch.streaming.latency import (
    read_all_latencies,
    read_buffered_messages,
    late_alerts_log,
    read_reported_latencies,
    start_alert_latency,
)
from revwatch.streaming.runner import BACKLOG, CONTINUOUS, await_queries
from revwatch.streaming.silence import silence_table, start_silence_watch
from revwatch.streaming.timeliness import rejected_messages_log
from tests.awkward import write_tables
from tests.compare import create_df, collect_sorted_rows

NOON = datetime(2024, 1, 1, 12)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def alert(received: float, taken: float | None = None, **fields) -> tuple:
    """Build an alert message. Arrival (`received`) and event (`taken`) times are seconds after noon."""
    taken = received if taken is None else taken
    defaults = {"event_id": f"e{received}", "event_time": str(at(taken))}
    defaults |= {"car_id": 1, "speed": 150, "rpm": 7000, "gear": 2, "expected_gear": 5}
    return at(received), json.dumps(defaults | fields)


class StreamHarness:
    """Manage the input topic, output paths and checkpoint of a streaming job under test."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.source = Recording(f"{folder}/topic")
        self.table = f"{folder}/table"
        self.side_table = f"{folder}/side"
        self.checkpoint = f"{folder}/checkpoint"

    def deliver(self, *messages: tuple) -> None:
        rows = [(self.sent + n, *message) for n, message in enumerate(messages)]
        create_df(self.spark, rows, MESSAGES).write.mode("append").parquet(
            self.source.path
        )
        self.sent += len(messages)

    def process(self, start, *args, **options) -> list:
        args = self.spark, self.source, *args, self.checkpoint
        queries = start(*args, cadence=BACKLOG, **options)
        await_queries(queries)
        return queries

    def crash_before_last_commit(self) -> None:
        """Switch to a checkpoint copy in which the last batch wrote its output but never committed."""

        def ignore_last_commit(folder: str, names: list[str]) -> list[str]:
            if Path(folder).name != "commits":
                return []
            return [max((name for name in names if name.isdigit()), key=int)]

        recovery_path = f"{self.checkpoint}-recovered"
        self.checkpoint = shutil.copytree(
            self.checkpoint, recovery_path, ignore=ignore_last_commit
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def count_state_rows(queries) -> int:
    return queries[0].lastProgress.stateOperators[0].numRowsTotal


def test_counter_counts_replayed_batch_once(spark, feed):
    options = {
        "clock": Clock.RECEIVED,
        "console": False,
        "window": "1 hour",
        "colors": ["Teal"],
    }
    feed.deliver(alert(0, color_name="Teal"), alert(100))
    feed.process(start_counter, feed.table, **options)
    feed.crash_before_last_commit()
    feed.deliver(alert(200, speed=180))
    feed.process(start_counter, feed.table, **options)
    summary_df = summary_table(spark, feed.table, ["Teal"]).current()
    assert collect_sorted_rows(summary_df) == [(at(0), at(3600), 3, 1, 180, 2, 7000)]


def test_processing_time_counter_assigns_batch_to_one_window_and_prints_it(
    spark, feed, capsys
):
    feed.deliver(alert(0), alert(5000), (at(9000), "unreadable"))
    feed.process(start_counter, feed.table)
    (window,) = summary_table(spark, feed.table).current().collect()
    assert window.num_of_rows == 3 and window.window_start > at(9000)
    assert f"|{window.window_start}|{window.window_end}|3 " in capsys.readouterr().out


def test_table_rejects_job_with_different_checkpoint(feed):
    feed.deliver(alert(0))
    feed.process(start_counter, feed.table, clock=Clock.RECEIVED, console=False)
    feed.checkpoint += "-new"
    with pytest.raises(ValueError, match="was not written with the checkpoint"):
        feed.process(start_counter, feed.table)


def test_expired_windows_are_evicted_without_losing_on_time_messages(spark, feed):
    early = alert(0, taken=600)
    delayed = alert(0, taken=-600)
    too_late = alert(1, taken=-600)
    for messages in ([early], [delayed, too_late], [alert(9000)]):
        feed.deliver(*messages)
        queries = feed.process(start_event_time_summary, feed.table, feed.side_table)
    windows_df = (
        summary_table(spark, feed.table).current().select("window_start", "num_of_rows")
    )
    assert collect_sorted_rows(windows_df) == [
        (at(-600), 1),
        (at(600), 1),
        (at(9000), 1),
    ]
    rejected_df = rejected_messages_log(spark, feed.side_table).read().drop("batch")
    assert collect_sorted_rows(rejected_df) == [(2, *too_late, "untimely")]
    assert count_state_rows(queries) == 1


@pytest.mark.parametrize(
    ("start", "options", "first_taken"),
    [
        (start_event_time_summary, {}, 7740),
        (start_sliding_alert_rate, {"window": "130 seconds"}, 7750),
        (start_alert_dedup, {}, 7771),
        (start_drives, {}, 7471),
    ],
)
def test_logged_late_messages_match_rows_dropped_by_watermark(
    spark, feed, start, options, first_taken
):
    """The first message advances the watermark to 7,770 s. The rest are read in a replayed batch."""
    output = MessageFolder(feed.table) if start is start_alert_dedup else feed.table
    feed.deliver(alert(9000))
    feed.process(start, output, feed.side_table, **options)
    late = alert(first_taken - 1, car_id=2)
    malformed = (at(9000), "unreadable")
    feed.deliver(late, alert(first_taken, car_id=3), malformed)
    (query,) = feed.process(start, output, feed.side_table, **options)
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert sum(op.numRowsDroppedByWatermark for op in operators) == 1
    feed.crash_before_last_commit()
    feed.process(start, output, feed.side_table, **options)
    rejected_df = rejected_messages_log(spark, feed.side_table).read().drop("batch")
    assert collect_sorted_rows(rejected_df) == [
        (1, *late, "overtaken"),
        (3, *malformed, "untimely"),
    ]


def test_dedup_recovers_from_crash_and_evicts_expired_ids(spark, feed):
    sink = MessageFolder(feed.table)
    feed.deliver(alert(2, taken=0, event_id="a"), alert(1, taken=0, event_id="a"))
    feed.process(start_alert_dedup, sink, feed.side_table)
    feed.deliver(alert(3, taken=0, event_id="a"), alert(3, taken=0, event_id="b"))
    feed.process(start_alert_dedup, sink, feed.side_table)
    feed.crash_before_last_commit()
    feed.deliver(alert(600, taken=0, event_id="b"), alert(9000))
    queries = feed.process(start_alert_dedup, sink, feed.side_table)
    emitted_ids = [
        json.loads(row.payload)["message_id"] for row in sink.read(spark).collect()
    ]
    assert sorted(emitted_ids) == [1, 3, 5]
    assert count_state_rows(queries) == 1


def test_late_reading_merges_drive_sessions_and_only_closed_ones_are_written(
    spark, feed
):
    for messages in ([alert(0), alert(600)], [alert(700, taken=300)], [alert(9000)]):
        feed.deliver(*messages)
        queries = feed.process(start_drives, feed.table, feed.side_table)
    merged_drive = (1, at(0), at(600), 3, 150, 7000)
    open_drive = (1, at(9000), at(9000), 1, 150, 7000)
    assert collect_sorted_rows(drive_table(spark, feed.table).read().drop("batch")) == [
        merged_drive
    ]
    assert collect_sorted_rows(read_all_drives(spark, feed.table, feed.checkpoint)) == [
        merged_drive,
        open_drive,
    ]
    assert count_state_rows(queries) == 1


def test_silence_is_detected_in_stream_time_and_closed_by_next_reading(spark, feed):
    for message, expected in (
        (alert(0), []),
        ((at(300), None), []),
        ((at(300.000001), None), [(1, at(0), None)]),
        (alert(500), [(1, at(0), at(500))]),
    ):
        feed.deliver(message)
        feed.process(start_silence_watch, feed.table)
        assert (
            collect_sorted_rows(silence_table(spark, feed.table).current()) == expected
        )
        feed.crash_before_last_commit()


def test_cooldown_state_survives_crashes_and_out_of_order_alerts(spark, feed):
    for messages in (
        [alert(10), alert(10), alert(30)],
        [alert(9), alert(69.999999)],
        [alert(70)],
    ):
        feed.deliver(*messages)
        feed.process(start_alert_cooldown, feed.table)
        feed.crash_before_last_commit()
    notifications_df = notification_table(spark, feed.table).read().drop("batch")
    assert collect_sorted_rows(notifications_df) == [
        (0, 1, at(10), 0),
        (5, 1, at(70), 4),
    ]


def test_missed_alert_is_recorded_and_expired_join_state_is_evicted(
    spark, feed, tmp_path
):
    alert_feed = StreamHarness(spark, tmp_path / "alerts")
    feed.deliver(alert(0, event_id="sent"), alert(1, event_id="lost"), alert(9000))
    alert_feed.deliver(
        alert(120, event_id="sent"), alert(121.000001, event_id="lost"), alert(9000)
    )
    feed.process(start_alert_latency, alert_feed.source, feed.table, feed.side_table)
    assert collect_sorted_rows(read_reported_latencies(spark, feed.table)) == [
        (0, 0, "sent", 120_000_000),
        (1, None, "lost", None),
        (2, 2, "e9000", 0),
    ]
    buffered_df = read_buffered_messages(spark, feed.checkpoint)
    assert collect_sorted_rows(buffered_df.select("side", "message_id")) == [
        ("due", 2),
        ("sent", 2),
    ]


def test_missed_alert_is_recorded_when_only_alert_topic_advances(spark, feed, tmp_path):
    alert_feed = StreamHarness(spark, tmp_path / "alerts")
    feed.deliver(alert(0))
    alert_feed.deliver(alert(9000))
    feed.process(start_alert_latency, alert_feed.source, feed.table, feed.side_table)
    assert collect_sorted_rows(
        read_all_latencies(spark, feed.table, feed.checkpoint)
    ) == [(0, None, "e0", None)]


def test_hot_event_id_matches_are_distributed_across_partitions(spark, feed, tmp_path):
    alert_feed = StreamHarness(spark, tmp_path / "alerts")
    feed.deliver(*[alert(0, event_id="flood")] * 900)
    alert_feed.deliver(alert(1, event_id="flood"))
    with (
        setting(spark, "spark.sql.shuffle.partitions", "8"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        feed.process(
            start_alert_latency, alert_feed.source, feed.table, feed.side_table
        )
    rows_per_file = (
        spark.read.parquet(feed.table).groupBy("_metadata.file_path").count().toPandas()
    )
    assert rows_per_file["count"].sum() == 900 and rows_per_file["count"].max() < 400


def test_missed_alerts_are_reported_during_detection_outage_and_corrected_later(
    spark, feed, tmp_path
):
    alert_feed = StreamHarness(spark, tmp_path / "alerts")
    alert_feed.deliver()
    feed.deliver(alert(0), alert(10), alert(9000, speed=50))
    feed.process(start_alert_latency, alert_feed.source, feed.table, feed.side_table)
    missed = [(0, None, "e0", None), (1, None, "e10", None)]
    assert collect_sorted_rows(read_reported_latencies(spark, feed.table)) == missed

    feed.crash_before_last_commit()
    alert_feed.deliver(alert(5, event_id="e0"))
    feed.deliver(alert(8000), alert(8950))
    outputs = feed.table, feed.side_table
    feed.process(start_alert_latency, alert_feed.source, *outputs, disorder_seconds=50)
    late = (3, None, "e8000", None)
    pending = (4, None, "e8950", None)
    expected = [(0, 0, "e0", 5_000_000), missed[1], late]
    assert collect_sorted_rows(read_reported_latencies(spark, feed.table)) == expected
    assert collect_sorted_rows(
        read_all_latencies(spark, feed.table, feed.checkpoint)
    ) == [*expected, pending]
    late_alerts_df = late_alerts_log(spark, feed.side_table).read()
    assert collect_sorted_rows(late_alerts_df) == [("due", 3, "e8000", at(8000), 1)]


def test_counter_prints_every_updated_window(feed, capsys):
    feed.deliver(*(alert(60 * minute) for minute in range(1500)))
    feed.process(start_counter, feed.table, clock=Clock.RECEIVED)
    window_starts = [
        line.split("|")[1] for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert window_starts == [str(at(60 * minute)) for minute in range(1500)]


def test_sliding_windows_evict_expired_state(spark, feed):
    for message in (alert(0), alert(9000)):
        feed.deliver(message)
        queries = feed.process(start_sliding_alert_rate, feed.table, feed.side_table)
    assert (
        alert_rate_table(spark, feed.table).current().count(),
        count_state_rows(queries),
    ) == (10, 5)


def test_cooldown_cleans_up_intermediate_files_after_long_alert_sequence(spark, feed):
    shared_dir = Path(shared_folder(spark))
    files_before = set(shared_dir.rglob("part-*"))
    feed.deliver(*(alert(40 * n) for n in range(9)))
    feed.process(start_alert_cooldown, feed.table)
    assert notification_table(spark, feed.table).read().count() == 5
    assert set(shared_dir.rglob("part-*")) <= files_before


def test_identical_lines_keep_distinct_message_ids_after_replay(spark, feed, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "alerts.json").write_text(
        f"{alert(0, event_id=None)[1]}\n" * 3
    )
    os.utime(
        tmp_path / "lines" / "alerts.json", (0, NOON.replace(tzinfo=UTC).timestamp())
    )
    feed.source, dedup_sink = MessageFolder(f"{tmp_path}/lines"), MessageFolder(
        f"{tmp_path}/passed"
    )
    for start, *outputs in (
        (start_alert_dedup, dedup_sink, f"{tmp_path}/untimely"),
        (start_alert_landing, feed.table),
        (start_quarantine, f"{tmp_path}/sound", feed.side_table),
    ):
        feed.checkpoint = f"{tmp_path}/{start.__name__}"
        feed.process(start, *outputs)
        feed.crash_before_last_commit()
        feed.process(start, *outputs)
    ids = collect_sorted_rows(spark.read.parquet(feed.table).select("message_id"))
    assert len(set(ids)) == dedup_sink.read(spark).count() == 3
    assert (
        collect_sorted_rows(
            quarantine_table(spark, feed.side_table).read().select("message_id")
        )
        == ids
    )
    assert [partition.name for partition in Path(feed.table).glob("*=*")] == [
        "received_date=2024-01-01"
    ]


def test_quarantine_preserves_payload_and_writes_exactly_once(spark, feed):
    malformed = at(1), ' {"speed":\n'
    feed.deliver(alert(0), malformed)
    feed.process(start_quarantine, feed.table, feed.side_table)
    feed.crash_before_last_commit()
    feed.process(start_quarantine, feed.table, feed.side_table)
    accepted = valid_readings_table(spark, feed.table)
    rejected = quarantine_table(spark, feed.side_table)
    assert collect_sorted_rows(accepted.read()) == [
        (0, at(0), "e0", at(0), 1, 150, 7000, 2, 0)
    ]
    assert collect_sorted_rows(rejected.read()) == [(1, *malformed, "not_object", 0)]


def test_live_pipeline_resumes_after_job_outage(spark, feed, tmp_path):
    lookup_dir = write_tables(tmp_path, cars=[(1, 10, 1, 1)], car_colors=[(1, "Black")])
    work_dir = f"{tmp_path}/work"
    options = {"clock": Clock.EVENT, "console": False, "cadence": CONTINUOUS}

    def process_and_get_counts(queries) -> list[tuple]:
        for query in queries:
            query.processAllAvailable()
        return collect_sorted_rows(
            summary_table(spark, f"{work_dir}/summary").current().select("num_of_black")
        )

    feed.deliver(alert(0), alert(1, speed=50))
    try:
        enrichment, detection, counter = start_chain(
            spark, feed.source, lookup_dir, work_dir, **options
        )
        assert process_and_get_counts([enrichment, detection, counter]) == [(1,)]
        detection.stop()
        feed.deliver(alert(2))
        assert process_and_get_counts([enrichment, counter]) == [(1,)]
        enrichment.stop()
        counter.stop()
        assert process_and_get_counts(
            start_chain(spark, feed.source, lookup_dir, work_dir, **options)
        ) == [(2,)]
    finally:
        for query in spark.streams.active:
            query.stop()
