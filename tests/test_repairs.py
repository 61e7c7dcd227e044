"""Test recovery of rejected messages and removal of faulty temperatures. The malformed payloads are synthetic."""

import math

import pytest

from airtally.functions.clock import SECOND
from airtally.operators.readings import deduplicate_readings
from airtally.operators.skew import TASK_ROWS_CONF_KEY
from airtally.operators.windows import (
    WindowConfig,
    archive_windows,
    compute_window_statistics,
)
from airtally.plans.ingest import recover_rejected_messages
from airtally.schemas import INSPECTIONS_SCHEMA
from airtally.session import session_settings
from airtally.sources import repairs
from airtally.sources.quarantine import QUARANTINE_TABLE
from airtally.sources.repairs import remove_faulty_temperatures
from airtally.sources.store import Store
from airtally.sources.tables import KeyedTable
from tests.support import (
    START,
    make_archive_df,
    assert_same_rows,
    at,
    make_df,
    make_message,
    make_messages_df,
    get_query_plan,
    make_raw_message,
    reading,
    values,
    write_data_folder,
)

SECONDS_PER_DAY = 86_400


def make_keyed_message(offset: int, payload: bytes, key: bytes | None = b"s2") -> dict:
    return make_raw_message(offset, payload, arrived=offset) | {"msg_key": key}


def test_recovery_inserts_missing_readings_without_overwriting(spark, tmp_path):
    conflicting_payload = b'{"sensor_id": "s1", "location": "north", "timestamp": "2024-01-01T00:00:00Z", "aqi": 1}'
    unrecoverable = [
        b"[" + conflicting_payload + b"] junk",
        b'{"aqi": NaN, "pm10": "3"}',
        b"[]",
        b'"text"',
        b"{cut",
    ]
    messages = [
        make_message(0, 0),
        make_keyed_message(
            1,
            b'[7, "{\\"aqi\\": 1}", [{"aqi": 1}], null, '
            + conflicting_payload
            + b', {"aqi": 2}, {"aqi": 9, "aqi": 3}]',
        ),
        make_keyed_message(
            2,
            b'{"sensor_id": 5, "timestamp": "soon", "aqi": 4, "pm10": "8", "humidity": NaN}',
        ),
        make_keyed_message(3, b'{"aqi": 5}', key=b"\xff"),
        *(
            make_keyed_message(10 + n, payload)
            for n, payload in enumerate(unrecoverable)
        ),
    ]
    data_dir = write_data_folder(tmp_path, {"sensor_messages": messages})
    store_dir = f"{tmp_path}/home"
    recovered_df = recover_rejected_messages(spark, data_dir, store_dir)
    assert values(
        recovered_df,
        "aqi",
        "item",
        "sensor_id",
        "event_time",
        "id_from_key",
        "time_from_arrival",
    ) == [
        (1.0, 4, "s1", at(0), False, False),
        (2.0, 5, "s2", at(1), True, True),
        (3.0, 6, "s2", at(1), True, True),
        (4.0, 0, "5", at(2), False, True),
    ]
    (row,) = recovered_df.filter("aqi = 4").collect()
    assert math.isnan(row.humidity) and (row.pm10, row.location, row.is_anomaly) == (
        0,
        "unknown",
        1,
    )

    store = Store(spark, store_dir)
    recover_rejected_messages(spark, data_dir, store_dir)
    assert values(store.readings.versions(), "sensor_id", "aqi") == [
        ("5", 4.0),
        ("s1", 75.0),
        ("s2", 3.0),
    ]
    assert set(unrecoverable) < set(
        values(
            KeyedTable(spark, f"{store_dir}/rejects", QUARANTINE_TABLE).read(),
            "payload",
        )
    )
    store.merge_messages(
        make_messages_df(spark, [make_message(20, 1, sensor_id="s2", location=None)])
    )
    assert values(store.readings.read(), "aqi") == [4.0, 75.0, 75.0]


@pytest.fixture
def inspections(spark):
    verdicts = [
        ("s1", "ok"),
        ("s1", "stuck"),
        ("s1", "noisy"),
        ("s2", "ok"),
        (None, "stuck"),
    ]
    rows = [
        {"sensor_id": sensor_id, "inspected_on": START.date(), "verdict": verdict}
        for sensor_id, verdict in verdicts
    ]
    return make_df(spark, rows, INSPECTIONS_SCHEMA)


def test_temperature_removal_is_idempotent_and_survives_archive_reload(
    spark, tmp_path, inspections
):
    archive_df = make_archive_df(
        spark,
        [
            reading(0, SECONDS_PER_DAY - 10, temperature=45.0),
            reading(1, SECONDS_PER_DAY - 5, sensor_id="s2", temperature=10.0),
            reading(2, SECONDS_PER_DAY + 5, temperature=40.0),
            reading(3, 100, temperature=None, aqi=200.0),
        ],
    )
    store = Store(spark, str(tmp_path))
    store.fill(archive_df)
    unaffected_windows = store.windows.read().filter("reading_count = 1").toArrow()
    columns = (
        "window_end",
        "withdrawn_count",
        "avg_temperature",
        "anomalies_before",
        "anomaly_count",
    )
    for _ in range(2):
        repaired_df = remove_faulty_temperatures(store, archive_df, inspections)
        assert values(repaired_df, *columns) == [
            (at(SECONDS_PER_DAY), 1, 10.0, 1, 0),
            (at(SECONDS_PER_DAY + 30), 1, 25.0, 2, 1),
        ]
        store.load_archive(archive_df)
        store.readings.compact()
        stored_readings = values(
            store.readings.versions(),
            "reading_id",
            "temperature",
            "is_anomaly",
            "version_count",
        )
        assert stored_readings == [
            (0, 0.0, 0, 1),
            (1, 10.0, 0, 1),
            (2, 40.0, 1, 1),
            (3, 0.0, 1, 1),
        ]
        assert_same_rows(
            store.windows.read().filter("reading_count = 1"), unaffected_windows
        )
        assert store.windows.versions().count() == len(unaffected_windows) + 4


def test_temperature_removal_does_not_restore_expired_rows(
    spark, tmp_path, inspections
):
    archive_df = make_archive_df(spark, [reading(0, 0)])
    store = Store(spark, str(tmp_path))
    store.fill(archive_df)
    store.expire(at(30 * SECONDS_PER_DAY))
    assert remove_faulty_temperatures(store, archive_df, inspections).isEmpty()
    assert store.inventory().isEmpty()


def test_temperature_removal_recomputes_only_affected_locations_and_days(
    spark, tmp_path, inspections, monkeypatch
):
    same_location = reading(1, -5, sensor_id="s2", temperature=8.0)
    other_location = reading(2, 5, sensor_id="s2", location="x")
    archive_df = make_archive_df(
        spark,
        [
            reading(0, 5),
            same_location,
            same_location,
            other_location,
            reading(3, SECONDS_PER_DAY + 5),
        ],
    )
    store = Store(spark, str(tmp_path))
    recomputed_ids = []
    store.fill(archive_df)

    def spy_archive_windows(readings, *args, **kwargs):
        recomputed_ids.extend(values(readings, "reading_id"))
        return archive_windows(readings, *args, **kwargs)

    monkeypatch.setattr(repairs, "archive_windows", spy_archive_windows)
    repaired_df = remove_faulty_temperatures(store, archive_df, inspections)
    assert values(repaired_df, "window_end", "reading_count", "avg_temperature") == [
        (at(30), 2, 8.0),
        (at(60), 1, 0.0),
    ]
    assert set(recomputed_ids) == {0, 1}


@pytest.mark.parametrize(("size", "slide"), [(60, 30), (60, 60), (50, 7)])
def test_archive_windows_uses_single_shuffle(spark, size, slide):
    event_offsets = [*range(-700, 700, 10), -START.timestamp() - 1, -START.timestamp()]
    rows = [
        reading(n, seconds, location=("a", "", None)[n % 3], aqi=float(n))
        for n, seconds in enumerate(event_offsets)
    ]
    archive_df = make_archive_df(spark, rows + rows[::2])
    window_config = WindowConfig(size * SECOND, slide * SECOND)
    with session_settings(spark, {TASK_ROWS_CONF_KEY: "100"}):
        windows_df = archive_windows(archive_df, window_config)
    assert get_query_plan(windows_df).count(") Exchange") == 1
    assert_same_rows(
        windows_df,
        compute_window_statistics(deduplicate_readings(archive_df), window_config),
    )
