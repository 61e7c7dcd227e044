"""Test that larger inputs increase the task count rather than the task size, without changing the results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from airtally.analytics import history
from airtally.operators.skew import GROUP_ROWS_CONF_KEY, TASK_ROWS_CONF_KEY
from airtally.operators.timelines import newest_first, find_runs, build_timelines
from airtally.plans import dashboard, health, health_sql
from airtally.session import session_settings
from tests.support import (
    make_archive_df,
    assert_same_rows,
    at,
    get_query_plan,
    query,
    reading,
    values,
    write_data_folder,
)


def make_sensor_readings(num_sensors: int) -> list[dict]:
    return [
        reading(
            n,
            n * 100,
            sensor_id=f"s{n % num_sensors}",
            location=f"place {n % 7}",
            pm2_5=float(n % 11),
        )
        for n in range(2000)
    ]


def get_max_task_rows(spark, job) -> int:
    """Return the row count of the largest output partition when targeting 200 rows per task."""
    expected = job().toArrow()
    with session_settings(
        spark, {TASK_ROWS_CONF_KEY: "200", GROUP_ROWS_CONF_KEY: "1000"}
    ):
        actual = job().withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected)
    return actual["task"].to_pandas().value_counts().max()


@pytest.mark.parametrize("sensors", [400, 1], ids=["quiet", "busy"])
def test_rolling_stats_task_size_is_bounded(spark, sensors):
    archive_df = make_archive_df(spark, make_sensor_readings(sensors))
    assert (
        get_max_task_rows(
            spark, lambda: history.compute_rolling_stats(archive_df, "pm2_5")
        )
        < 200
    )


def test_ranking_uses_single_shuffle_with_bounded_task_size(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"sensor_readings": make_sensor_readings(400)}
    )
    assert (
        get_max_task_rows(spark, lambda: dashboard.rank_at_time(spark, data_dir)) < 400
    )
    assert (
        get_query_plan(dashboard.rank_at_time(spark, data_dir)).count(") Exchange") == 1
    )


def test_ewma_task_size_is_bounded(spark):
    archive_df = make_archive_df(spark, make_sensor_readings(400))
    assert (
        get_max_task_rows(spark, lambda: history.compute_ewma(archive_df, "pm2_5"))
        < 200
    )


def test_find_runs_task_size_is_bounded(spark):
    archive_df = make_archive_df(spark, make_sensor_readings(400))
    assert (
        get_max_task_rows(
            spark,
            lambda: find_runs(
                build_timelines(archive_df, ["location"], order=[newest_first()]),
                "location",
            ),
        )
        < 400
    )


def test_location_history_task_size_is_bounded_with_skewed_sensor(spark, tmp_path):
    skewed_readings = [
        reading(2000 + n, n, sensor_id="busy", location=f"place {min(n, 900) % 7}")
        for n in range(1200)
    ]
    catalog = [{"sensor_id": "busy", "location": "place 4"}]
    data_dir = write_data_folder(
        tmp_path,
        {
            "sensor_readings": make_sensor_readings(400) + skewed_readings,
            "sensor_catalog": catalog,
        },
    )
    assert (
        get_max_task_rows(
            spark, lambda: health.sensor_location_history(spark, data_dir)
        )
        < 400
    )
    expected = query(data_dir, health_sql.SENSOR_LOCATION_HISTORY)
    assert_same_rows(health.sensor_location_history(spark, data_dir), expected)


def test_timeline_task_size_is_bounded_with_skewed_sensor(spark):
    archive_df = make_archive_df(
        spark,
        [reading(n, n) for n in range(1200 * spark.sparkContext.defaultParallelism)],
    )
    assert (
        get_max_task_rows(spark, lambda: build_timelines(archive_df, ["location"]).rows)
        < 800
    )


def test_find_runs_adds_only_one_sort(spark):
    descending_timelines = build_timelines(
        make_archive_df(spark, make_sensor_readings(400)),
        ["location"],
        order=[newest_first()],
    )
    assert (
        get_query_plan(find_runs(descending_timelines, "location")).count(") Sort")
        == get_query_plan(descending_timelines.rows).count(") Sort") + 1
    )


def test_find_runs_groups_consecutive_nulls(spark, either_plan):
    aqi_values = [None, None, 1.0, 1.0, 1.0, 2.0, None, None]
    archive_df = make_archive_df(
        spark, [reading(n, n, aqi=aqi) for n, aqi in enumerate(aqi_values)]
    )
    runs_df = find_runs(
        build_timelines(archive_df, ["aqi"], order=[newest_first()]), "aqi"
    )
    assert values(runs_df, "start_time", "end_time", "next_time", "aqi", "length") == [
        (at(0), at(1), at(2), None, 2),
        (at(2), at(4), at(5), 1.0, 3),
        (at(5), at(5), at(6), 2.0, 1),
        (at(6), at(7), None, None, 2),
    ]
