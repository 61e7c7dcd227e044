"""Jobs that build, maintain and export the stored tables. Each returns the data it wrote."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics.history import aggregate_hourly_points
from airtally.analytics.rollup import HourlyRollup
from airtally.operators.readings import points
from airtally.operators.versions import VERSION_COUNT_COLUMN
from airtally.operators.windows import archive_windows
from airtally.plans.moments import ARCHIVE_CUTOFFS, NOW
from airtally.schemas import METRICS, SERIES_TAGS
from airtally.sources.dataset import read_archive, read_table, get_recorded_topic
from airtally.sources.line_sinks import export_line_files
from airtally.sources.measurements import (
    READING_MEASUREMENT,
    WINDOW_MEASUREMENT,
    Measurement,
)
from airtally.sources.repairs import remove_faulty_temperatures
from airtally.sources.scratch import materialize, create_unique_folder
from airtally.sources.store import HOURLY_POINT_TABLE, POINT_COLUMNS, RETENTION, Store
from airtally.sources.tables import KeyedTable
from airtally.streaming.replay import split_into_batches


def rebuild_window_table(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Recompute sliding-window statistics over the full history, including late readings."""
    store = Store(spark, home or create_unique_folder(spark, "store"))
    store.rebuild_windows(read_archive(spark, data_dir))
    return store.windows.read()


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic dump into a reading table built from the archive, and return each point with its origin."""
    store = Store(spark, create_unique_folder(spark, "store"))
    store.load_archive(read_archive(spark, data_dir))
    store.merge_messages(get_recorded_topic(data_dir).read(spark))
    return store.points_with_origin()


def compact_point_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all point versions, compact the table, and return it with each point's version count."""
    store = Store(spark, create_unique_folder(spark, "store"))
    store.load_archive(read_archive(spark, data_dir))
    store.readings.compact()
    return store.readings.versions().select(
        *SERIES_TAGS, "event_time", "reading_id", *METRICS, VERSION_COUNT_COLUMN
    )


def expire_old_points(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Store the readings and windows, enforce the retention period on both, and return the remaining points."""
    store = Store(spark, create_unique_folder(spark, "store"))
    store.fill(read_archive(spark, data_dir))
    store.expire(now, retention)
    return store.readings.read().select(*SERIES_TAGS, "event_time", *METRICS)


def withdraw_faulty_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings and windows, remove temperatures from faulty sensors, and return the repaired windows."""
    store = Store(spark, create_unique_folder(spark, "store"))
    archive_df = read_archive(spark, data_dir)
    store.fill(archive_df)
    return remove_faulty_temperatures(
        store, archive_df, read_table(spark, data_dir, "sensor_inspections")
    ).select(
        "location",
        "window_end",
        "withdrawn_count",
        "reading_count",
        "avg_temperature",
        "max_temperature",
        "min_temperature",
        "anomalies_before",
        "anomaly_count",
    )


def downsample_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write hourly means for each series, to be retained after the raw points expire."""
    home = home or create_unique_folder(spark, "history")
    table = KeyedTable(spark, f"{home}/hourly-points", HOURLY_POINT_TABLE)
    table.replace(aggregate_hourly_points(points(read_archive(spark, data_dir))))
    return table.read()


def incremental_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = ARCHIVE_CUTOFFS,
    home: str | None = None,
) -> DataFrame:
    """Incrementally load the archive into an hourly rollup by location."""
    rollup = HourlyRollup(spark, home or create_unique_folder(spark, "rollup"))
    for batch_df in split_into_batches(read_archive(spark, data_dir), cuts):
        rollup.load(batch_df)
    return rollup.read()


def export_reading_points(
    spark: SparkSession, data_dir: str, lines_dir: str | None = None
) -> DataFrame:
    """Export every point in line protocol format."""
    points_df = points(read_archive(spark, data_dir)).select(*POINT_COLUMNS)
    return _export_line_protocol(READING_MEASUREMENT, points_df, lines_dir).select(
        *SERIES_TAGS, "event_time", "line"
    )


def export_window_points(
    spark: SparkSession, data_dir: str, lines_dir: str | None = None
) -> DataFrame:
    """Export every sliding window in line protocol format."""
    lines_df = _export_line_protocol(
        WINDOW_MEASUREMENT, archive_windows(read_archive(spark, data_dir)), lines_dir
    )
    return lines_df.select("location", "window_end", "series", "time_ns", "line")


def _export_line_protocol(
    measurement: Measurement, df: DataFrame, lines_dir: str | None
) -> DataFrame:
    """Export `df` as line protocol, materializing it first so the returned lines exactly match those written."""
    lines_df = measurement.encode(materialize(df, "export"))
    export_line_files(
        lines_df,
        lines_dir or f"{create_unique_folder(lines_df.sparkSession, 'export')}/lines",
    )
    return lines_df
