"""Tests for line protocol export to and import from an external store. No network requests are made."""

import gzip
import math
import urllib.error
import uuid
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pytest

from airtally.operators.readings import points
from airtally.plans import ingest, ingest_sql, storage, storage_sql
from airtally.session import session_settings
from airtally.sources import line_import
from airtally.sources.line_import import import_lines
from airtally.sources.line_sinks import WriteEndpoint
from airtally.sources.measurements import READING_MEASUREMENT
from airtally.sources.store import POINT_COLUMNS, Store
from tests.support import (
    NAN,
    make_archive_df,
    assert_same_rows,
    get_query_plan,
    query,
    reading,
    values,
)

# Dummy URL and token for testing.
URL = "http://store.invalid/write"
TOKEN = "made-up"


def read_lines(directory: Path) -> list[str]:
    return sorted(
        line
        for file in directory.rglob("*.txt")
        for line in file.read_text("utf-8").split("\n")
        if line
    )


def encode_readings(spark, rows: list[dict]):
    return READING_MEASUREMENT.encode(points(make_archive_df(spark, rows)))


def test_encodes_reading_as_line_protocol(spark):
    assert values(encode_readings(spark, [reading(0, 10.123456)]), "line") == [
        "sensor_reading,location=north,sensor_id=s1 "
        "aqi=75.0,co2_ppm=420.0,humidity=60.0,is_anomaly=0i,pm10=30.0,pm2_5=17.7,temperature=20.0 1704067210123456000"
    ]


def test_encoding_escapes_tags_and_omits_empty_tags_and_nan_fields(spark):
    (line,) = values(
        encode_readings(
            spark, [reading(0, 0, sensor_id="", location="a, b=\n", aqi=NAN)]
        ),
        "line",
    )
    assert line.startswith(
        r"sensor_reading,location=a\,\ b\=\n co2_ppm=420.0,humidity=60.0,is_anomaly=1i,"
    )


def test_window_export_writes_lines_matching_window_aggregates(
    spark, awkward_dir, tmp_path
):
    exported = (
        storage.export_window_points(spark, awkward_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    assert read_lines(tmp_path) == sorted(row["line"] for row in exported)

    windows = query(awkward_dir, storage_sql.REBUILD_WINDOW_TABLE).to_pylist()
    expected = {
        (window.pop("location"), window.pop("window_end")): window for window in windows
    }
    assert len(exported) == len(expected)
    for row in exported:
        series, fields, time_ns = row["line"].rsplit(" ", 2)
        assert series == row["series"]
        assert (
            int(time_ns)
            == row["time_ns"]
            == round(row["window_end"].timestamp()) * 10**9
        )
        parsed = {
            name: float(text.removesuffix("i"))
            for name, text in (f.split("=") for f in fields.split(","))
        }
        window = expected[row["location"], row["window_end"].replace(tzinfo=None)]
        assert parsed == pytest.approx(
            {name: value for name, value in window.items() if math.isfinite(value)}
        )


def test_live_ingest_emits_one_line_per_point_and_window(spark, awkward_dir):
    line_counts = dict(
        ingest.live_topic_to_store(spark, awkward_dir)
        .groupBy("measurement")
        .count()
        .collect()
    )
    assert line_counts == {
        "sensor_reading": query(
            awkward_dir, ingest_sql.INGEST_READINGS_STREAM
        ).num_rows,
        "sensor_aggregation": query(
            awkward_dir, ingest_sql.WINDOW_STATS_STREAM
        ).num_rows,
    }


def test_export_import_round_trip(spark, tmp_path):
    locations = ("north", "a,sensor_id=b", "two\tlines\r\n", 'Ω "x" ', "ends in \\")
    rows = [
        reading(i, i + 0.000001, location=location)
        for i, location in enumerate(locations)
    ]
    source = Store(spark, f"{tmp_path}/source")
    target = Store(spark, f"{tmp_path}/copy")
    source.fill(
        make_archive_df(
            spark,
            [
                *rows,
                reading(9, 0, sensor_id="", pm10=1e-7),
                reading(10, 0, sensor_id="\\"),
            ],
        )
    )
    assert (
        source.export_lines(f"{tmp_path}/dump")
        == import_lines(target, f"{tmp_path}/dump").added
    )
    assert_same_rows(
        target.readings.read().select(*POINT_COLUMNS),
        source.readings.read().select(*POINT_COLUMNS),
    )
    assert_same_rows(target.windows.read(), source.windows.read())
    with pytest.raises(FileExistsError):
        source.export_lines(f"{tmp_path}/dump")


def test_import_accounts_for_every_line_of_external_dump(spark, tmp_path):
    """The malformed lines are synthetic test data."""
    time_ns = "1704067201000000999"
    outcomes = {
        f"sensor_reading,location=north,sensor_id=a pm10=9 {time_ns}": "used",
        f"sensor_reading,location=north,sensor_id=a pm10=1.5 {time_ns}": "used",
        f"sensor_reading,sensor_id=a,location=north is_anomaly=1i {time_ns}": "used",
        f"sensor_reading,sensor_id=b temperature=45 {time_ns} ": "used",
        f'sensor_reading,location=north,rack-id=7,sensor_id=c pm10=2u,temperature="warm",ok=T {time_ns}': "used",
        rf'sensor_reading,sensor_id=d note="a \" b,pm10=7",pm10=3e0 {time_ns}': "used",
        f"sensor_reading,location=north,sensor_id=s1 pm10=1 {time_ns}": "used",
        f"sensor_aggregation reading_count=4i {time_ns}": "used",
        "sensor_reading,sensor_id=e pm10=9": "bad_time",
        "sensor_reading,sensor_id=e pm10=9 soon": "bad_time",
        f"sensor_reading,sensor_id=e pm10= {time_ns}": "malformed",
        f'sensor_reading,sensor_id=e note="open {time_ns}': "malformed",
        f"sensor_reading,sensor_id pm10=1 {time_ns}": "malformed",
        "sensor_reading": "malformed",
        f"sensor_reading,sensor_id=e volts=3.3 {time_ns}": "no_values",
        f"sensor_readings,location=north pm10=9 {time_ns}": "other_measurement",
        "# a comment": "comment",
        "": "comment",
    }
    (tmp_path / "dump.txt").write_text("".join(f"{line}\n" for line in outcomes))
    store = Store(spark, f"{tmp_path}/store")
    store.load_archive(make_archive_df(spark, [reading(0, 1)]))
    report = import_lines(store, f"{tmp_path}/dump.txt")
    assert (report.added, report.lines) == (5, Counter(outcomes.values()))
    rejects = dict(values(spark.read.parquet(report.rejects), "line", "reason"))
    assert rejects == {
        line: outcome
        for line, outcome in outcomes.items()
        if outcome not in ("used", "comment")
    }
    assert values(
        store.readings.read(),
        "sensor_id",
        "location",
        "temperature",
        "pm10",
        "is_anomaly",
    ) == [
        ("a", "north", 0.0, 1.5, 1),
        ("b", "unknown", 45.0, 0.0, 1),
        ("c", "north", 0.0, 2.0, 0),
        ("d", "unknown", 0.0, 3.0, 0),
        ("s1", "north", 20.0, 30.0, 0),
    ]
    assert values(store.windows.read(), "location", "avg_aqi", "reading_count") == [
        ("unknown", 0.0, 4)
    ]
    assert import_lines(store, f"{tmp_path}/dump.txt").added == 0


def test_executors_respect_request_batch_size(spark, tmp_path):
    @dataclass(frozen=True)
    class RecordingEndpoint(WriteEndpoint):
        def deliver(self, request):
            assert (request.full_url, request.get_header("Authorization")) == (
                URL,
                f"Token {TOKEN}",
            )
            (tmp_path / f"{uuid.uuid4()}.txt").write_bytes(
                gzip.decompress(request.data)
            )

    lines_df = encode_readings(spark, [reading(i, i) for i in range(10)])
    assert RecordingEndpoint(URL, TOKEN, lines_per_request=3).write(lines_df) == 10
    assert read_lines(tmp_path) == values(lines_df, "line")
    assert max(len(file.read_text().splitlines()) for file in tmp_path.iterdir()) == 3


@pytest.mark.parametrize(("status", "tries"), [(503, 3), (429, 3), (400, 1)])
def test_only_transient_errors_are_retried(monkeypatch, status, tries):
    requests = []

    def raise_http_error(_, request):
        requests.append(request)
        raise urllib.error.HTTPError(URL, status, "failed", None, None)

    monkeypatch.setattr(WriteEndpoint, "deliver", raise_http_error)
    with pytest.raises(urllib.error.HTTPError):
        WriteEndpoint(URL, attempts=3, first_pause_seconds=0).send(["a line"])
    assert len(requests) == tries


def test_lines_merge_in_file_order_without_sort_or_higher_order_functions(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "dump").mkdir()
    for name, field_values in {
        "a": range(50),
        "b": range(100, 300),
        "c": range(500, 600),
    }.items():
        field = "aqi" if name == "a" else "humidity"
        lines = (
            f"sensor_reading,sensor_id=s pm10={value},{field}={value} 1000\n"
            for value in field_values
        )
        (tmp_path / "dump" / name).write_text("".join(lines))
    plans, materialize = [], line_import.materialize
    monkeypatch.setattr(
        line_import,
        "materialize",
        lambda df, name: plans.append(get_query_plan(df)) or materialize(df, name),
    )
    store = Store(spark, f"{tmp_path}/store")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        import_lines(store, f"{tmp_path}/dump")
    assert values(store.readings.read(), "pm10", "humidity", "aqi") == [
        (599.0, 599.0, 49.0)
    ]
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("SortAggregate", "lambdafunction", "split(")
    )


def test_export_does_not_duplicate_encoded_text_in_parquet(
    spark, awkward_dir, tmp_path
):
    exported_df = storage.export_window_points(spark, awkward_dir, str(tmp_path))
    assert read_lines(tmp_path) == sorted(values(exported_df, "line"))
    assert {"line", "series"}.isdisjoint(
        spark.read.parquet(*exported_df.inputFiles()).columns
    )
