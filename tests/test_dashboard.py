"""Tests for window aggregates and dashboard panels against hand-calculated results."""

import pytest

from airtally.analytics import dashboard, views
from airtally.functions.clock import DAY, MINUTE, SECOND, Span
from airtally.operators.readings import points, deduplicate_readings
from airtally.operators.skew import GROUP_ROWS_CONF_KEY
from airtally.operators.windows import WindowConfig, compute_window_statistics
from airtally.plans import dashboard as jobs
from airtally.session import session_settings
from airtally.sources.frames import limit_files_per_task
from airtally.sources.store import Store
from tests.support import (
    make_archive_df,
    assert_same_rows,
    at,
    make_message,
    get_query_plan,
    reading,
    values,
    write_data_folder,
)


@pytest.fixture
def archive(spark):
    temperatures = {10: 20.0, 30: 40.0, 50: None}
    return make_archive_df(
        spark,
        [
            reading(second, second, temperature=value)
            for second, value in temperatures.items()
        ],
    )


def test_sliding_windows_include_each_reading_twice_and_ignore_null_metrics(archive):
    windows = compute_window_statistics(deduplicate_readings(archive))
    columns = (
        "window_end",
        "avg_temperature",
        "max_temperature",
        "min_temperature",
        "anomaly_count",
        "reading_count",
    )
    assert values(windows, *columns) == [
        (at(30), 20, 20, 20, 0, 1),
        (at(60), 30, 40, 20, 1, 3),
        (at(90), 40, 40, 40, 1, 2),
    ]


def test_window_duration_is_configurable(archive):
    tumbling_windows = compute_window_statistics(
        deduplicate_readings(archive), WindowConfig(size=MINUTE, slide=MINUTE)
    )
    assert values(tumbling_windows, "window_end", "reading_count") == [(at(60), 3)]


def test_summary_stats_include_stored_zeros_and_exclude_end_time(archive):
    assert values(dashboard.compute_summary_stats(points(archive), at(60))) == [
        (3, 1, 20.0, 75.0)
    ]
    assert values(dashboard.compute_summary_stats(points(archive), at(50))) == [
        (2, 1, 30.0, 75.0)
    ]
    assert values(dashboard.compute_summary_stats(points(archive), at(10))) == [
        (0, 0, None, None)
    ]


def test_partial_bucket_is_clipped_to_range_end(archive):
    chart = dashboard.build_chart(
        points(archive), ["temperature"], Span(at(5), at(45)), by=["location"]
    )
    assert values(chart, "time", "value", "band") == [
        (at(30), 20.0, "green"),
        (at(45), 40.0, "red"),
    ]


def test_chart_requires_positive_bucket_width(archive):
    with pytest.raises(ValueError, match="positive"):
        dashboard.build_chart(
            points(archive), ["aqi"], Span(at(0), at(60)), every=0 * SECOND
        )


def test_anomaly_legend_sum_double_counts_across_overlapping_windows(archive):
    legend = dashboard.build_anomaly_legends(
        compute_window_statistics(deduplicate_readings(archive))
    )
    assert values(legend, "sum_value", "anomaly_count") == [(2, 1)]


def test_bucket_width_scales_with_time_range():
    assert [
        views.choose_bucket_width(duration) / SECOND
        for duration in (MINUTE, 150 * MINUTE, 7 * DAY)
    ] == [30, 30, 2040]


def test_live_dashboard_refresh_reflects_processed_messages(spark, tmp_path):
    messages = [
        make_message(0, 10),
        make_message(1, 20, 25, sensor_id="s2", temperature=40.0),
        make_message(2, 40, 61, temperature=30.0),
    ]
    data_dir = write_data_folder(tmp_path, {"sensor_messages": messages})
    panels_df = jobs.live_dashboard(
        spark, data_dir, cuts=[at(30)], panels=[1, 4, 5, 10]
    )
    summary_stats = values(
        panels_df.filter("panel < 5"), "refreshed_at", "value", "band", "label"
    )
    assert summary_stats == [
        (at(25), 2.0, "blue", None),
        (at(25), 75.0, "yellow", "Moderat"),
        (at(61), 3.0, "blue", None),
        (at(61), 75.0, "yellow", "Moderat"),
    ]
    chart = values(
        panels_df.filter("refresh = 1 AND panel = 5"),
        "sensor_id",
        "time",
        "band",
        "position",
        *views.LEGEND_COLUMNS,
    )
    assert chart == [
        ("s1", at(30), "green", 2, 25.0, 30.0, 20.0, 30.0),
        ("s1", at(60), "green", 1, 25.0, 30.0, 20.0, 30.0),
        ("s2", at(30), "red", 1, 40.0, 40.0, 40.0, 40.0),
    ]
    assert values(panels_df.filter("panel = 10"), "refresh", "time", "sum_value") == [
        (1, at(30), 2.0),
        (1, at(60), 2.0),
    ]


def test_rejects_unknown_panel(spark, tmp_path):
    with pytest.raises(ValueError, match="no panel 11"):
        views.panels(Store(spark, str(tmp_path)), at(0), shown=[11])


def test_panel_and_legend_jobs_accept_time_range_and_store(spark, archive, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"sensor_readings": archive.toArrow().to_pylist()}
    )
    home = f"{tmp_path}/home"
    Store(spark, home).fill(archive)
    span = Span(at(20), at(61))
    for job in (
        jobs.temperature_series,
        jobs.anomaly_windows,
        jobs.anomaly_legend,
        jobs.rank_at_time,
    ):
        assert_same_rows(
            job(spark, "no such folder", span, home=home), job(spark, data_dir, span)
        )
    legend = jobs.legend_summary(spark, data_dir, span, home=home).filter(
        "field = 'temperature'"
    )
    assert values(legend, "bucket_count", "last_value") == [(1, 20.0)]
    assert values(jobs.readings_last_hour(spark, "no such folder", at(60), home)) == [3]


def test_single_request_prunes_partitions_outside_time_range(spark, tmp_path):
    requests = [
        {
            "request_id": n,
            "field": "aqi",
            "range_start": at(n),
            "range_stop": at(n + 3600),
        }
        for n in (0, 3600)
    ]
    data_dir = write_data_folder(tmp_path, {"panel_requests": requests})
    home = f"{tmp_path}/home"
    Store(spark, home).load_archive(
        make_archive_df(spark, [reading(0, 5), reading(1, 3600)])
    )
    # Corrupt the second hour's partition so that any attempt to read it fails.
    next(tmp_path.glob("home/**/hour=*T01/*.parquet")).write_text("damaged")
    views_df = jobs.serve_panel_views(
        spark, data_dir, request_id=0, buckets=7, home=home
    )
    bucket_end = at(515 - at(0).timestamp() % 515)
    assert values(views_df, "request_id", "bucket_seconds", "time", "band") == [
        (0, 515, bucket_end, "yellow")
    ]


@pytest.mark.parametrize(
    ("group_rows", "shuffles"),
    [("1000", 1), ("3", 4)],
    ids=["quiet", "one busy series"],
)
def test_legends_use_single_shuffle_unless_series_are_skewed(
    spark, tmp_path, monkeypatch, group_rows, shuffles
):
    readings = [
        reading(0, 5, aqi=900.0),
        reading(1, 5, aqi=10.0),
        reading(2, 6, aqi=20.0),
        reading(3, 40, aqi=105.0),
    ]
    request = {
        "request_id": 0,
        "field": "aqi",
        "range_start": at(0),
        "range_stop": at(60),
    }
    tables = {
        "sensor_readings": [*readings, reading(4, 5, sensor_id="s2")],
        "panel_requests": [request],
    }
    plans = []
    original_materialize = views.materialize
    monkeypatch.setattr(
        views,
        "materialize",
        lambda df, label: plans.append(get_query_plan(df))
        or original_materialize(df, label),
    )
    with session_settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}):
        views_df = jobs.serve_panel_views(
            spark, write_data_folder(tmp_path, tables), buckets=2
        )
    assert values(views_df, "sensor_id", "value", "band", "position", "mean_value") == [
        ("s1", 15.0, "green", 2, 60.0),
        ("s1", 105.0, "orange", 1, 60.0),
        ("s2", 75.0, "yellow", 1, 75.0),
    ]
    assert [plan.count(") Exchange") for plan in plans] == [shuffles]


def test_highly_compressed_files_are_spread_across_scan_tasks(spark, tmp_path):
    path = f"{tmp_path}/chart values"
    num_files = 5 * spark.sparkContext.defaultParallelism
    spark.range(num_files, numPartitions=num_files).write.parquet(path)
    df = limit_files_per_task(spark.read.parquet(path))
    assert values(df) == list(range(num_files))
    assert df.rdd.getNumPartitions() >= num_files / 2
