"""Tests for derived streams: state across batches and restarts, state eviction and idempotent batch replay."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from airtally import schemas
from airtally.operators.messages import decode_valid_readings
from airtally.operators.readings import to_points
from airtally.plans import streams, streams_sql
from airtally.plans.moments import TOPIC_CUTOFFS
from airtally.sources import scratch
from airtally.sources.tables import KeyedTable
from airtally.streaming import feeds
from airtally.streaming.deployment import Deployment
from airtally.streaming.live_totals import RecentPoints, get_latest_totals
from airtally.streaming.runner import RunConfig, await_all
from tests.streams import StreamHarness
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    make_messages_df,
    query,
    make_raw_message,
    reading,
    values,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("narrow_shuffles")


def make_deployment(spark, home: Path, **settings: str) -> Deployment:
    defaults = {
        "AIRTALLY_HOME": str(home),
        "AIRTALLY_SOURCE": f"{home}/inbox",
        "AIRTALLY_DRAIN": "true",
    }
    return Deployment(spark, defaults | settings)


def make_feed(
    spark, home: Path, name: str, **settings: str
) -> tuple[StreamHarness, KeyedTable]:
    deployment = make_deployment(spark, home, **settings)
    return (
        StreamHarness(home, lambda _: deployment.watch([name])),
        deployment.tables[name],
    )


def count_state_rows(harness: StreamHarness) -> int:
    state_dir = next(
        harness.home.glob(f"**/carry/airtally-batch-{harness.delivered - 1}-*")
    )
    return pq.read_table(state_dir / "rows").num_rows


def make_alarm_message(seconds: float, sensor_id: str = "s1") -> dict:
    return make_message(int(seconds), seconds, sensor_id=sensor_id, aqi=200.0)


def test_deduplicates_retries_across_batches(spark, tmp_path):
    harness, table = make_feed(spark, tmp_path, "distinct")
    harness.deliver(
        make_message(0, 10, humidity=None), make_message(1, 10, humidity=None)
    )
    harness.deliver(
        make_message(2, 10, humidity=None, latitude=1.0),
        make_message(3, 10, humidity=61.0),
    )
    assert values(table.versions(), "humidity") == [61.0, None]
    harness.repeat_last_batch()
    assert values(table.read(), "humidity") == [61.0, None]


def test_late_anomaly_merges_open_incidents_and_closed_incidents_are_evicted(
    spark, tmp_path
):
    harness, table = make_feed(spark, tmp_path, "incidents")
    columns = ("start_time", "end_time", "anomaly_count", "sensor_count")
    harness.deliver(make_alarm_message(0), make_alarm_message(130))
    assert values(table.read(), *columns) == [
        (at(0), at(0), 1, 1),
        (at(130), at(130), 1, 1),
    ]
    harness.deliver(make_alarm_message(60, "s2"), make_alarm_message(1000))
    harness.repeat_last_batch()
    harness.deliver(make_alarm_message(140), make_alarm_message(1120))
    assert values(table.read(), *columns) == [
        (at(0), at(130), 3, 2),
        (at(1000), at(1120), 2, 1),
    ]
    assert count_state_rows(harness) == 1


def test_corroborates_alarms_across_batches_and_evicts_expired_state(spark, tmp_path):
    harness, table = make_feed(spark, tmp_path, "alarms")
    harness.deliver(make_alarm_message(0), make_alarm_message(1))
    harness.deliver(
        make_alarm_message(61, "s2"),
        make_alarm_message(1),
        make_alarm_message(242, "s3"),
    )
    harness.repeat_last_batch()
    harness.deliver(make_alarm_message(272))
    expected = [(at(0), 0), (at(1), 1), (at(61), 1), (at(242), 1), (at(272), 1)]
    assert values(table.read(), "event_time", "witness_count") == expected
    assert count_state_rows(harness) == 3


def test_retains_earlier_corroboration_until_alarm_is_final(spark, tmp_path):
    harness, table = make_feed(spark, tmp_path, "alarms")
    harness.deliver(
        make_alarm_message(0, "earlier"),
        make_alarm_message(60, "judged"),
        make_alarm_message(240, "newest"),
    )
    harness.deliver(make_alarm_message(120, "later"))
    assert dict(values(table.read(), "sensor_id", "witness_count"))["judged"] == 2


def test_streaming_matches_batch_results_within_allowed_lateness(spark, tmp_path):
    rng, messages = Random(6), []
    for offset in range(240):
        seconds, sensor = rng.randrange(150) * 10, rng.randrange(40)
        overrides = {
            "sensor_id": f"s{sensor}",
            "location": f"place {sensor % 8}",
            "aqi": rng.choice((75, 200, 200)),
        }
        messages += [
            make_message(
                2 * offset + attempt, seconds, seconds + rng.randrange(120), **overrides
            )
            for attempt in (0, 1)
        ]
    data_dir = write_data_folder(tmp_path, {"sensor_messages": messages})
    statements = {
        "distinct": streams_sql.STREAM_DEDUP_READINGS,
        "incidents": streams_sql.STREAM_ANOMALY_SESSIONS,
        "alarms": streams_sql.STREAM_CORROBORATED_ANOMALIES,
        "silences": streams_sql.STREAM_SILENCE_ALERTS,
    }
    deployment = make_deployment(spark, tmp_path)
    harness = StreamHarness(tmp_path, lambda _: deployment.watch(list(statements)))
    for start in range(0, 1800, 300):
        harness.deliver(
            *(
                row
                for row in messages
                if at(start) <= row["arrived_at"] < at(start + 300)
            )
        )
    for name, statement in statements.items():
        expected = query(data_dir, statement)
        assert_same_rows(
            deployment.tables[name].read().select(expected.column_names), expected
        )


def test_band_state_persists_across_batches_and_ignores_late_readings(spark, tmp_path):
    harness, table = make_feed(spark, tmp_path, "bands")
    harness.deliver(make_message(0, 10, aqi=10.0), make_message(1, 20, aqi=20.0))
    harness.deliver(make_message(2, 15, aqi=400.0), make_message(3, 30, aqi=49.0))
    harness.deliver(make_message(4, 40, aqi=None), make_message(5, 50, aqi=50.0))
    harness.repeat_last_batch()
    transitions = values(table.read(), "event_time", "previous_band", "band")
    assert transitions == [(at(10), None, "green"), (at(50), "green", "yellow")]


def test_silence_alert_opens_as_event_time_advances_and_closes_when_sensor_resumes(
    spark, tmp_path
):
    harness, table = make_feed(spark, tmp_path, "silences")
    harness.deliver(make_message(0, 0), make_message(1, 300, sensor_id="s2"))
    assert table.read().isEmpty()
    harness.deliver(make_message(2, 301, sensor_id="s2"))
    assert values(table.read()) == [("s1", at(0), at(300), None)]
    harness.deliver(make_message(3, 400))
    harness.repeat_last_batch()
    assert values(table.read()) == [("s1", at(0), at(300), at(400))]


def test_live_totals_apply_corrections_and_expire_readings_after_one_hour(
    spark, tmp_path
):
    harness, table = make_feed(spark, tmp_path, "totals")
    harness.deliver(
        make_message(0, 0, aqi=200.0), make_message(1, 10, arrived=11, aqi=100.0)
    )
    assert values(get_latest_totals(table)) == [(at(11), 2, 1, 20.0, 150.0)]
    harness.deliver(make_message(2, 0, arrived=20, aqi=50.0))
    harness.repeat_last_batch()
    assert values(get_latest_totals(table)) == [(at(20), 2, 0, 20.0, 75.0)]
    harness.deliver(make_raw_message(3, None, arrived=3605))
    assert values(get_latest_totals(table)) == [(at(3605), 1, 0, None, None)]


def test_small_batch_rereads_only_updated_and_boundary_partitions(
    spark, tmp_path, monkeypatch
):
    def add_messages(*rows: dict) -> None:
        recent_points.add(
            to_points(decode_valid_readings(make_messages_df(spark, list(rows))))
        )

    def spy_read_sums(folders, as_of):
        scanned_minutes[:] = sorted(
            int(folder.rpartition("=")[2]) % 1440 for folder in folders
        )
        return RecentPoints.read_sums(recent_points, folders, as_of)

    recent_points = RecentPoints(spark, RunConfig(str(tmp_path)))
    scanned_minutes = []
    monkeypatch.setattr(recent_points, "read_sums", spy_read_sums)
    add_messages(
        *(
            make_message(minute, 60 * minute + 20, temperature=minute)
            for minute in range(62)
        )
    )
    assert (
        recent_points.figures(at(3630)) == (60, 22, 58.0, 75.0)
        and len(scanned_minutes) == 61
    )
    add_messages(make_message(99, 60 * 40 + 20, arrived=3660, temperature=0))
    assert recent_points.figures(at(3690)) == (
        60,
        22,
        59.0,
        75.0,
    ) and scanned_minutes == [1, 40, 55, 56, 60, 61]
    assert len(list(tmp_path.glob("**/minute=*"))) == 61


@pytest.mark.parametrize(
    "settings",
    [{}, {"AIRTALLY_MAX_AHEAD_SECONDS": "60"}],
    ids=["by default", "with a limit"],
)
def test_far_future_timestamp_does_not_drop_other_readings(spark, tmp_path, settings):
    deployment = make_deployment(spark, tmp_path, **settings)
    year_seconds = 365 * 86_400
    harness = StreamHarness(
        tmp_path,
        lambda _: deployment.watch(["distinct", "incidents", "alarms", "bands"]),
    )
    harness.deliver(make_message(0, year_seconds, arrived=0, aqi=200.0))
    harness.deliver(make_alarm_message(10))
    harness.deliver(
        make_alarm_message(20, "s2"),
        make_message(30, 30),
        make_message(31, 10, arrived=31, aqi=200.0),
    )
    tables = {name: table.read() for name, table in deployment.tables.items()}
    assert values(deployment.tables["distinct"].versions(), "event_time") == [
        at(10),
        at(20),
        at(30),
        at(year_seconds),
    ]
    assert values(tables["incidents"], "start_time", "end_time", "anomaly_count") == [
        (at(10), at(20), 3)
    ]
    assert values(tables["alarms"], "event_time", "witness_count") == [
        (at(10), 1),
        (at(20), 1),
    ]
    assert values(tables["bands"], "event_time", "band") == [
        (at(10), "red"),
        (at(20), "red"),
        (at(30), "yellow"),
    ]
    for name, late_rows in {
        "incidents": [],
        "alarms": [],
        "bands": [(at(10), "late")],
    }.items():
        assert values(tables[f"{name}-skipped"], "event_time", "reason") == [
            *late_rows,
            (at(year_seconds), "ahead"),
        ]


@pytest.mark.parametrize(
    ("lateness", "kept", "skipped"), [("120", [1000], [500]), ("600", [500, 1000], [])]
)
def test_skips_anomalies_beyond_allowed_lateness(
    spark, tmp_path, lateness, kept, skipped
):
    harness, table = make_feed(
        spark, tmp_path, "incidents", AIRTALLY_LATENESS_SECONDS=lateness
    )
    harness.deliver(make_alarm_message(1000))
    harness.deliver(make_alarm_message(500))
    skipped_df = make_deployment(spark, tmp_path).tables["incidents-skipped"].read()
    assert values(table.read(), "start_time") == list(map(at, kept))
    assert values(skipped_df, "event_time") == list(map(at, skipped))


def test_maintenance_lists_stale_state_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "discard", lambda *_: None)
    deployment = make_deployment(spark, tmp_path)
    harness = StreamHarness(tmp_path, lambda _: deployment.watch(["bands", "totals"]))
    for offset, seconds in enumerate([0, 4000, 4001]):
        harness.deliver(make_message(offset, seconds))
    state_dir, points_dir = (Path(path).name for path in deployment.maintain(at(0)))
    assert (
        state_dir.startswith("airtally-batch-0-")
        and points_dir == f"minute={round(at(0).timestamp()) // 60}"
    )


def test_late_and_future_readings_do_not_overwrite_latest_state(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", feeds.LATEST_STATE_TABLE)
    run_config = RunConfig(f"{tmp_path}/progress")

    def drain(source_dir: str) -> None:
        await_all(
            feeds.start_latest_state(
                spark.readStream.schema(schemas.READINGS_SCHEMA).parquet(source_dir),
                table,
                run_config,
            )
        )

    harness = StreamHarness(tmp_path, drain, schemas.READINGS_SCHEMA)
    harness.deliver(reading(0, 100), reading(1, 100, sensor_id="s2"))
    harness.deliver(
        reading(2, 50),
        reading(3, 900, arrived_at=at(101)),
        reading(4, 100, sensor_id="s2"),
    )
    harness.repeat_last_batch()
    assert values(table.read(), "sensor_id", "reading_id") == [("s1", 0), ("s2", 4)]


def test_enriches_each_sample_exactly_once(spark, tmp_path):
    catalog = make_df(
        spark, [{"sensor_id": "s1", "location": "north"}], schemas.CATALOG_SCHEMA
    )

    def drain(source_dir: str) -> None:
        samples = spark.readStream.schema(schemas.SAMPLES_SCHEMA).parquet(source_dir)
        await_all(
            feeds.start_enrichment(
                samples, catalog, f"{tmp_path}/table", RunConfig(f"{tmp_path}/progress")
            )
        )

    harness = StreamHarness(tmp_path, drain, schemas.SAMPLES_SCHEMA)
    harness.deliver({"sample_id": 0, "sensor_id": "s1"})
    harness.deliver({"sample_id": 1, "sensor_id": "S1"})
    harness.repeat_last_batch()
    enriched_df = spark.read.parquet(f"{tmp_path}/table")
    assert values(enriched_df, "sample_id", "listed", "location") == [
        (0, True, "north"),
        (1, False, None),
    ]


@pytest.mark.parametrize(
    ("job", "cuts", "statement"),
    [
        pytest.param(
            streams.stream_silence_alerts,
            TOPIC_CUTOFFS,
            streams_sql.STREAM_SILENCE_ALERTS,
            id="silences",
        ),
        pytest.param(
            streams.stream_live_totals, (), streams_sql.STREAM_LIVE_TOTALS, id="totals"
        ),
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, job, cuts, statement
):
    assert_same_rows(job(spark, awkward_dir, cuts), query(awkward_dir, statement))


def test_job_resumes_from_checkpoint_in_home_directory(spark, awkward_dir, tmp_path):
    first_run_df = streams.stream_dedup_readings(spark, awkward_dir, str(tmp_path))
    second_run_df = streams.stream_dedup_readings(spark, awkward_dir, str(tmp_path))
    assert set(second_run_df.inputFiles()) == set(first_run_df.inputFiles()) != set()
