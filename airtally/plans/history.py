"""Time-series jobs over the full reading history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import history
from airtally.analytics.dashboard import BUCKET
from airtally.operators.readings import points
from airtally.sources.dataset import read_archive


def field_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot points to one row per value, numbered in time order per sensor, location and field."""
    archive_df = read_archive(spark, data_dir)
    return history.unpivot_points(points(archive_df), sized_by=archive_df)


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per series and in total."""
    return history.series_sizes(points(read_archive(spark, data_dir)))


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value per sensor and metric."""
    return history.get_latest_values(read_archive(spark, data_dir))


def location_series(
    spark: SparkSession, data_dir: str, every: timedelta = BUCKET
) -> DataFrame:
    """Compute means per location and time bucket, ignoring missing values rather than zero-filling them."""
    return history.compute_location_means(read_archive(spark, data_dir), every)


def chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's PM2.5 to hourly first, last, min and max, preserving spikes in long-range charts."""
    column_mapping = {"bucket_start": "hour_start"} | {
        f"{stat}_value": f"{stat}_pm" for stat in ("first", "last", "min", "max")
    }
    return history.downsample_m4(
        read_archive(spark, data_dir), "pm2_5"
    ).withColumnsRenamed(column_mapping)


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to 15-minute intervals, interpolating across gaps of up to two hours."""
    return history.resample(read_archive(spark, data_dir), "temperature")


def rolling_day_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's rolling 24-hour mean and max PM2.5 as of each reading."""
    rolling_df = history.compute_rolling_stats(read_archive(spark, data_dir), "pm2_5")
    return rolling_df.withColumnsRenamed({"mean": "mean_24h", "max": "max_24h"})


def smoothed_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of each sensor's PM2.5, with a ten-minute half-life."""
    return history.compute_ewma(read_archive(spark, data_dir), "pm2_5")
