"""Tests for the CLI commands, from publishing data to building the dashboard."""

from datetime import UTC, datetime, timedelta

import pytest

from airtally.cli import main
from airtally.functions.clock import Span
from airtally.plans.dashboard import aqi_series
from airtally.plans.index import discover_all_jobs, parse_job_kwargs
from tests.support import (
    DEFAULT_READING,
    at,
    make_message,
    reading,
    values,
    write_data_folder,
)


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setenv("AIRTALLY_HOME", f"{tmp_path}/home")
    monkeypatch.setenv("AIRTALLY_SOURCE", f"{tmp_path}/topic")
    monkeypatch.setenv("AIRTALLY_DRAIN", "true")
    tables = {
        "sensor_readings": [reading(0, 10), reading(1, -30 * 86_400)],
        "sensor_messages": [make_message(0, 20)],
        "device_samples": [
            DEFAULT_READING | {"sample_id": 0, "sampled_at": at(30), "pm2_5": 70.8}
        ],
        "sensor_catalog": [DEFAULT_READING],
    }
    return write_data_folder(tmp_path, tables)


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_all_jobs())


def test_job_kwargs_are_parsed_by_type():
    assert all(parse_job_kwargs(job, {}) == {} for job in discover_all_jobs().values())
    span = Span(datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 7, 2, tzinfo=UTC))
    kwargs = parse_job_kwargs(
        aqi_series, {"every": "60", "span": "2025-07-01/2025-07-02T02:00+02:00"}
    )
    assert kwargs == {"every": timedelta(minutes=1), "span": span}
    with pytest.raises(ValueError, match="it takes: span, every"):
        parse_job_kwargs(aqi_series, {"width": "60"})


def test_run_command_writes_job_output(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "readings_last_hour",
            data_dir,
            "--set",
            "now=2024-01-01T00:01",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result")) == [1]


def test_deployment_lifecycle_from_initial_load_to_migration(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    now_args = ["--now", "2024-01-01T00:01"]
    monkeypatch.setenv("AIRTALLY_READINGS_TARGET", f"{tmp_path}/elsewhere")
    main(["load", data_dir])
    main(["backfill", f"{data_dir}/sensor_messages.parquet"])
    main(["publish", data_dir])
    main(["process"])
    main(["maintain", *now_args])
    assert "hour=2023-12-02T00" in capsys.readouterr().out

    main(["dashboard", *now_args, "--output", f"{tmp_path}/panels"])
    summary_stats = spark.read.parquet(f"{tmp_path}/panels").filter("panel <= 4")
    assert values(summary_stats, "panel", "value") == [
        (1, 3.0),
        (2, 1.0),
        (3, 20.0),
        (4, 150.0),
    ]

    main(["dashboard", *now_args, "--panels", "4", "--output", f"{tmp_path}/one-panel"])
    assert values(
        spark.read.parquet(f"{tmp_path}/one-panel"), "panel", "band", "label"
    ) == [(4, "red", "Nesănătos")]

    main(["recover"])
    main(["withdraw", data_dir])
    main(["watch", "latest"])
    main(["read", "latest", "--output", f"{tmp_path}/latest"])
    assert values(
        spark.read.parquet(f"{tmp_path}/latest"), "sensor_id", "event_time"
    ) == [("s1", at(30))]

    main(["export", f"{tmp_path}/dump"])
    monkeypatch.setenv("AIRTALLY_HOME", f"{tmp_path}/new-home")
    monkeypatch.delenv("AIRTALLY_READINGS_TARGET")
    main(["import", f"{tmp_path}/dump"])
    main(["read", "readings", "--output", f"{tmp_path}/moved"])
    assert values(spark.read.parquet(f"{tmp_path}/moved"), "event_time") == [
        at(10),
        at(20),
        at(30),
    ]


def test_enrich_command_adds_location_to_uploaded_samples(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/device_samples.parquet").write.parquet(
        f"{tmp_path}/uploads"
    )
    main(["enrich", f"{tmp_path}/uploads", data_dir])
    assert values(
        spark.read.parquet(f"{tmp_path}/home/samples"), "sample_id", "location"
    ) == [(0, "north")]
