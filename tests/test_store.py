"""Test upserts, compaction and retention, including the resulting files on disk."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.analytics.rollup import HourlyRollup
from airtally.functions.clock import DAY, Span
from airtally.plans.storage import downsample_history, rebuild_window_table
from airtally.sources.generations import GenerationManager
from airtally.sources.scratch import create_unique_folder
from airtally.sources.store import Store
from airtally.sources.tables import KeyedTable, TableSpec
from tests.support import (
    make_archive_df,
    at,
    make_df,
    make_message,
    make_messages_df,
    get_query_plan,
    reading,
    values,
    write_data_folder,
)

SECONDS_PER_DAY = 86_400
RETENTION_CUTOFF_SECONDS = SECONDS_PER_DAY + 3600
EVENT_OFFSETS_SECONDS = (
    0,
    RETENTION_CUTOFF_SECONDS - 100,
    RETENTION_CUTOFF_SECONDS,
    2 * SECONDS_PER_DAY,
    400 * SECONDS_PER_DAY,
)
NOW = at(RETENTION_CUTOFF_SECONDS) + 7 * DAY


@pytest.fixture
def home(spark) -> str:
    return create_unique_folder(spark, "test")


def filled(spark, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    store.fill(
        make_archive_df(
            spark,
            [
                reading(reading_id, seconds)
                for reading_id, seconds in enumerate(EVENT_OFFSETS_SECONDS)
            ],
        )
    )
    return store


def list_data_files(base_dir: str | Path, day: str = "") -> set[Path]:
    return set(Path(base_dir).glob(f"**/*-[0-9]*/*={day}*/*.parquet"))


def get_scanned_partitions(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def count_stored_rows(base_dir: str) -> int:
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(base_dir))


def test_latest_version_replaces_entire_row_regardless_of_write_order(spark, home):
    store = Store(spark, home)
    store.load_archive(make_archive_df(spark, [reading(2, 0, temperature=None)]))
    store.load_archive(make_archive_df(spark, [reading(1, 0, temperature=39.0)]))
    assert values(store.readings.read(), "reading_id", "temperature", "is_anomaly") == [
        (2, 0.0, 0)
    ]


def test_backfill_is_idempotent_and_leaves_other_days_unchanged(spark, home):
    store = filled(spark, home)
    files_before = list_data_files(home)
    backfill_df = make_messages_df(
        spark, [make_message(0, 0, aqi=1.0), make_message(1, 5, aqi=2.0)]
    )
    for _ in range(2):
        store.merge_messages(backfill_df)
        merged_rows = values(store.points_with_origin(), "aqi", "origin")
        assert merged_rows == [
            (1.0, "replaced"),
            (2.0, "inserted"),
            *[(75.0, "kept")] * 4,
        ]
    assert list_data_files(home) == files_before | list_data_files(home, "2024-01-01")


def test_compaction_preserves_readings_and_version_counts(spark, home):
    store = Store(spark, home)
    versions = [reading(1, 0), reading(1, 0), reading(2, 0, aqi=2.0), reading(3, 1)]
    store.load_archive(make_archive_df(spark, versions).repartition(4))
    rows_before = values(store.readings.read())
    store.readings.compact()
    assert values(store.readings.read()) == rows_before
    assert (len(list_data_files(home)), count_stored_rows(home)) == (1, 2)
    assert "Exchange" not in get_query_plan(store.readings.read())

    compacted_files = list_data_files(home)
    store.readings.compact()
    assert list_data_files(home) == compacted_files

    store.load_archive(make_archive_df(spark, [*versions, reading(4, 0, aqi=4.0)]))
    store.readings.compact()
    assert values(store.readings.versions(), "reading_id", "version_count") == [
        (3, 1),
        (4, 3),
    ]


def test_lower_id_arriving_after_compaction_is_counted_once(spark, home):
    store = Store(spark, home)
    for reading_id, expected_count in ((5, 1), (3, 2), (3, 2), (5, 2), (7, 3), (5, 3)):
        store.load_archive(make_archive_df(spark, [reading(reading_id, 0)]))
        store.readings.compact()
        assert values(store.readings.versions(), "version_count") == [expected_count]


def test_compaction_can_skip_current_day(spark, home):
    store = filled(spark, home)
    previous_day_files = list_data_files(home, "2024-01-02")
    current_day_files = list_data_files(home, "2024-01-03")
    store.readings.compact(before=at(2 * SECONDS_PER_DAY + 5))
    assert (
        list_data_files(home, "2024-01-02") != previous_day_files
        and list_data_files(home, "2024-01-03") == current_day_files
    )


def test_compaction_deduplicates_keys_across_days(spark, home):
    spec = TableSpec(
        "name string, time timestamp", key=("name",), version=("time",), time="time"
    )
    table = KeyedTable(spark, home, spec)
    table.upsert(
        make_df(
            spark,
            [{"name": "a", "time": at(seconds)} for seconds in EVENT_OFFSETS_SECONDS],
            spec.schema,
        )
    )
    table.compact()
    assert values(table.read()) == [("a", at(EVENT_OFFSETS_SECONDS[-1]))]
    assert count_stored_rows(home) == 1


def test_upsert_during_compaction_is_not_lost(spark, home, monkeypatch):
    store = filled(spark, home)
    original_finish = GenerationManager.finish

    def upsert_then_finish(manager, *args):
        store.load_archive(make_archive_df(spark, [reading(9, 0)]))
        original_finish(manager, *args)

    monkeypatch.setattr(GenerationManager, "finish", upsert_then_finish)
    store.readings.compact()
    assert values(store.readings.read(), "reading_id") == [1, 2, 3, 4, 9]


def test_expire_deletes_only_expired_readings_and_windows_from_disk(spark, home):
    store = filled(spark, home)
    unaffected_files = list_data_files(home, "2024-01-03")
    store.expire(NOW)
    assert values(store.readings.read(), "event_time") == [
        at(seconds) for seconds in EVENT_OFFSETS_SECONDS[2:]
    ]
    assert min(values(store.windows.read(), "window_end")) == at(
        RETENTION_CUTOFF_SECONDS + 30
    )
    assert (
        count_stored_rows(f"{home}/readings"),
        count_stored_rows(f"{home}/windows"),
    ) == (3, 6)
    assert list_data_files(home, "2024-01-03") == unaffected_files

    remaining_files = list_data_files(home)
    store.expire(NOW)
    assert list_data_files(home) == remaining_files


def test_interrupted_expire_leaves_data_unchanged_and_can_be_retried(
    spark, home, monkeypatch
):
    def crash(*_):
        raise OSError("interrupted")

    store = filled(spark, home)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(GenerationManager, "finish", crash)
        store.expire(NOW)
    assert values(store.readings.read(), "reading_id") == [0, 1, 2, 3, 4]
    store.expire(NOW)
    assert values(store.readings.read(), "reading_id") == [2, 3, 4]
    assert count_stored_rows(f"{home}/readings") == 3


def test_obsolete_files_in_external_dir_are_listed_but_not_deleted(spark, tmp_path):
    store = filled(spark, str(tmp_path))
    files_before = list_data_files(tmp_path)
    store.expire(NOW)
    assert values(store.readings.read(), "reading_id") == [2, 3, 4]
    assert list_data_files(tmp_path) > files_before
    obsolete_partitions = [
        Path(partition_dir).name for partition_dir in store.readings.spent_folders()
    ]
    assert obsolete_partitions == [
        "hour=2024-01-01T00",
        "hour=2024-01-02T00",
        "hour=2024-01-02T01",
    ]


def test_time_range_read_prunes_hourly_partitions(spark, home):
    readings_df = filled(spark, home).readings.read(
        Span(at(RETENTION_CUTOFF_SECONDS), at(RETENTION_CUTOFF_SECONDS + 1))
    )
    assert values(readings_df, "reading_id") == [2]
    assert get_scanned_partitions(readings_df) == {"hour=2024-01-02T01"}


def test_sparse_history_is_partitioned_by_day_and_overridden_by_later_hourly_upserts(
    spark, home
):
    store = Store(spark, home)
    store.load_archive(
        make_archive_df(spark, [reading(hour, hour * 3600) for hour in range(72)])
    )
    store.readings.compact()
    store.load_archive(make_archive_df(spark, [reading(99, SECONDS_PER_DAY + 3600)]))
    day, hour = "day=2024-01-02", "hour=2024-01-02T01"
    for cutoff, expected_partitions in (
        (at(0), {day, hour}),
        (at(SECONDS_PER_DAY + 7200), {day, hour}),
        (at(2 * SECONDS_PER_DAY), {day}),
    ):
        store.readings.compact(cutoff)
        readings_df = store.readings.read(
            Span(at(SECONDS_PER_DAY + 3600), at(SECONDS_PER_DAY + 7201))
        )
        assert (
            values(readings_df, "reading_id"),
            get_scanned_partitions(readings_df),
        ) == ([26, 99], expected_partitions)
    assert values(
        store.readings.versions().filter("version_count > 1"),
        "reading_id",
        "version_count",
    ) == [(99, 2)]
    assert count_stored_rows(home) == 72


def test_rejects_invalid_arguments(spark, home):
    store = Store(spark, home)
    with pytest.raises(ValueError, match="is_anomaly"):
        store.readings.upsert(make_archive_df(spark, []))
    with pytest.raises(ValueError, match="positive"):
        store.expire(NOW, retention=-DAY)


@pytest.mark.parametrize("job", [rebuild_window_table, downsample_history])
def test_rerun_overwrites_table(spark, tmp_path, home, job):
    job(
        spark,
        write_data_folder(
            tmp_path, {"sensor_readings": [reading(0, 0, location="old")]}
        ),
        home,
    )
    result_df = job(
        spark,
        write_data_folder(
            tmp_path, {"sensor_readings": [reading(0, SECONDS_PER_DAY, location="new")]}
        ),
        home,
    )
    assert set(values(result_df, "location")) == {"new"}


def test_rollup_applies_corrections_and_rewrites_only_affected_hours(spark, home):
    rollup = HourlyRollup(spark, home)
    initial_df = make_archive_df(
        spark,
        [
            reading(0, 0, temperature=-20.0),
            reading(1, 3600),
            reading(3, 5, location="east"),
        ],
    )
    correction_df = make_archive_df(
        spark, [reading(2, 0, location="south", temperature=5.0)]
    )
    rollup.load(initial_df)
    rollup.load(correction_df)
    rewritten_df = rollup.hours.versions().filter("write_number = 2")
    assert values(rewritten_df, "location", "hour_start") == [
        ("north", at(0)),
        ("south", at(0)),
    ]
    assert get_scanned_partitions(rollup.earlier_readings(correction_df)) - {
        "rows"
    } == {"hour=2024-01-01T00"}

    expected = [
        ("east", at(0), 1, 20.0),
        ("north", at(3600), 1, 20.0),
        ("south", at(0), 1, 5.0),
    ]
    assert (
        values(
            rollup.read(), "location", "hour_start", "reading_count", "min_temperature"
        )
        == expected
    )
    rollup.load(initial_df)
    assert (
        values(
            rollup.read(), "location", "hour_start", "reading_count", "min_temperature"
        )
        == expected
    )
