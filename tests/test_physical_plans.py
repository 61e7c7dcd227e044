"""Check the physical plan properties that jobs rely on to scale."""

import re

import pytest

from airtally.plans import dashboard, health, history, ingest, reports
from tests.support import get_query_plan


def get_plan_operators(plan: str) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_temperature_series_pushes_down_time_filter_and_prunes_columns(
    spark, fleet_dir
):
    plan = get_query_plan(dashboard.temperature_series(spark, fleet_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "reading_id",
        "sensor_id",
        "location",
        "event_time",
        "temperature",
    }


def test_particulate_series_uses_single_scan(spark, fleet_dir):
    assert (
        get_plan_operators(
            get_query_plan(dashboard.particulate_series(spark, fleet_dir))
        ).count("Scan")
        == 1
    )


def test_duplicate_points_are_dropped_before_shuffle(spark, fleet_dir):
    operators = get_plan_operators(
        get_query_plan(dashboard.readings_last_hour(spark, fleet_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        reports.anomaly_episodes,
        reports.spike_readings,
        health.stuck_values,
        history.rolling_day_particulates,
    ],
)
def test_time_series_jobs_use_single_shuffle_without_skew(spark, fleet_dir, job):
    assert (
        get_plan_operators(get_query_plan(job(spark, fleet_dir))).count("Exchange") == 1
    )


def test_decoding_avoids_python_udfs_and_reparsing_json_in_filters(spark, fleet_dir):
    plan = get_query_plan(ingest.decode_messages(spark, fleet_dir))
    assert "Python" not in plan
    assert not re.search(r"Condition : .*from_json", plan)
