"""Test the processor across micro-batches, restarts and failures. The malformed payload is synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from airtally.functions.clock import Span
from airtally.sources.quarantine import QUARANTINE_TABLE
from airtally.sources.store import Store
from airtally.sources.tables import KeyedTable
from airtally.streaming.processor import BatchReport, Processor
from airtally.streaming.runner import await_first
from airtally.streaming.settings import ProcessorSettings
from tests.streams import StreamHarness
from tests.support import (
    make_archive_df,
    at,
    make_message,
    make_raw_message,
    reading,
    values,
)

pytestmark = pytest.mark.usefixtures("narrow_shuffles")


def make_processor_harness(
    spark, base_dir, on_batch=None, **overrides
) -> StreamHarness:
    def run_processor(source: str) -> None:
        Processor(
            spark,
            ProcessorSettings.under(str(base_dir), source, drain=True, **overrides),
            on_batch,
        ).run()

    return StreamHarness(base_dir, run_processor)


def get_window_counts(store: Store) -> dict:
    return dict(values(store.windows.read(), "window_end", "reading_count"))


def test_late_readings_are_stored_but_excluded_from_closed_windows(spark, tmp_path):
    harness = make_processor_harness(spark, tmp_path)
    store = Store(spark, str(tmp_path))
    harness.deliver(make_message(0, 10), make_message(1, 40))
    harness.deliver(make_message(2, 20), make_message(3, 180))
    harness.deliver(make_message(4, 15), make_message(5, 45))
    assert get_window_counts(store) == {
        at(30): 2,
        at(60): 3,
        at(90): 2,
        at(210): 1,
        at(240): 1,
    }
    assert store.readings.read().count() == 6


def test_batch_replay_is_idempotent_but_resent_reading_counts_twice_in_windows(
    spark, tmp_path
):
    harness = make_processor_harness(spark, tmp_path)
    store = Store(spark, str(tmp_path))
    harness.deliver(make_message(0, 10))
    harness.deliver(
        make_message(1, 10, arrived=11, aqi=151.0),
        make_raw_message(2, b"{cut"),
        make_message(3, 0, timestamp="soon"),
    )
    harness.repeat_last_batch()
    assert values(store.readings.read(), "aqi", "is_anomaly") == [(151.0, 1)]
    assert get_window_counts(store) == {at(30): 2, at(60): 2}
    rejected_df = KeyedTable(spark, f"{tmp_path}/rejects", QUARANTINE_TABLE).read()
    assert values(rejected_df, "msg_offset", "reason") == [
        (2, "not_object"),
        (3, "bad_time"),
    ]


def test_max_ahead_prevents_future_timestamps_from_advancing_watermark(spark, tmp_path):
    harness = make_processor_harness(spark, tmp_path, max_ahead=timedelta(minutes=1))
    store = Store(spark, str(tmp_path))
    harness.deliver(make_message(0, 86_400, arrived=5))
    harness.deliver(make_message(1, 10))
    assert get_window_counts(store) == {at(30): 1, at(60): 1}
    assert store.readings.read().count() == 2


def test_last_window_write_wins_regardless_of_reading_count(spark, tmp_path):
    def get_stored_counts() -> set:
        return set(values(store.windows.read(), "reading_count", "anomaly_count"))

    store = Store(spark, str(tmp_path))
    store.fill(make_archive_df(spark, [reading(i, i) for i in range(3)]))
    first_harness = make_processor_harness(spark, tmp_path)
    first_harness.deliver(
        make_message(0, 10, aqi=200.0), make_message(1, 11, aqi=200.0)
    )
    first_harness.repeat_last_batch()
    assert get_stored_counts() == {(2, 2)}

    store.windows.compact()
    (tmp_path / "anew").mkdir()
    second_harness = make_processor_harness(
        spark, tmp_path / "anew", windows_target=f"{tmp_path}/windows"
    )
    second_harness.deliver(make_message(0, 10), make_message(1, 11))
    assert get_stored_counts() == {(2, 0)}
    first_harness.deliver(make_message(2, 12))
    assert get_stored_counts() == {(3, 2)}


def test_stream_periodically_compacts_hourly_partitions(spark, tmp_path):
    harness = make_processor_harness(spark, tmp_path, max_per_batch=2, tidy_every=4)
    store = Store(spark, str(tmp_path))
    for offset in range(9):
        harness.put(make_message(offset, offset))
    harness.deliver(make_message(9, 3600))
    readings_df = store.readings.read(Span(at(0), at(900)))
    assert readings_df.count() == 9
    assert sorted(file.split("/")[-3] for file in readings_df.inputFiles()) == [
        "appended-1",
        "rewritten-1",
    ]


def test_empty_batch_produces_no_files_or_reports(spark, tmp_path):
    reports = []
    harness = make_processor_harness(spark, tmp_path, reports.append)
    harness.deliver()
    assert reports == [] and list(tmp_path.glob("**/*=*")) == []
    harness.deliver(make_message(0, 10))
    assert set(reports) == {BatchReport("readings", 1, 1), BatchReport("windows", 1, 2)}


def test_line_protocol_sink_writes_latest_version_once(spark, tmp_path):
    harness = make_processor_harness(
        spark, tmp_path, readings_target=f"lines:{tmp_path}/outbox"
    )
    harness.deliver(make_message(1, 10, aqi=2.0), make_message(0, 10, aqi=1.0))
    harness.repeat_last_batch()
    (line,) = values(spark.read.text(f"{tmp_path}/outbox"), "value")
    assert " aqi=2.0," in line


def test_query_failure_stops_all_queries(spark, tmp_path):
    def fail_on_readings(report: BatchReport) -> None:
        if report.branch == "readings":
            raise OSError("the disk is full")

    harness = StreamHarness(
        tmp_path,
        lambda source: Processor(
            spark, ProcessorSettings.under(str(tmp_path), source), fail_on_readings
        ).run(),
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        harness.deliver(make_message(0, 10))
    assert spark.streams.active == []


def test_stopping_one_query_stops_all_queries(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    readings_query, windows_query = Processor(
        spark, ProcessorSettings.under(str(tmp_path), f"{tmp_path}/inbox")
    ).start()
    windows_query.stop()
    await_first(readings_query, windows_query)
    assert not readings_query.isActive


def test_environment_overrides_default_settings():
    defaults = ProcessorSettings.from_environment("/home", {"AIRTALLY_SOURCE": ""})
    assert (defaults.source, defaults.windows_target) == (
        "kafka://localhost:9092/sensor-data",
        "/home/windows",
    )
    assert (defaults.reading_trigger.seconds, defaults.window_trigger.seconds) == (
        5,
        30,
    )

    # The token is a dummy value.
    environment = {
        "AIRTALLY_LATENESS_SECONDS": "600",
        "AIRTALLY_BOUNDS": "hot=35",
        "AIRTALLY_TOKEN": "made-up",
    }
    settings = ProcessorSettings.from_environment("/home", environment)
    assert (settings.windowing.lateness, settings.rules[0].bound, settings.token) == (
        timedelta(minutes=10),
        35,
        "made-up",
    )
    assert "made-up" not in repr(settings)
    with pytest.raises(ValueError, match="true or false"):
        ProcessorSettings.from_environment("/home", {"AIRTALLY_DRAIN": "maybe"})
