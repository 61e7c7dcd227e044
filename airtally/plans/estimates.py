"""Jobs that summarise the archive using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import estimates
from airtally.sources.dataset import read_archive
from airtally.sources.scratch import create_unique_folder


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each metric per location, for setting thresholds."""
    return estimates.estimate_metric_percentiles(read_archive(spark, data_dir))


def approx_active_sensors(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write hourly sensor sketches and use them to estimate distinct sensor counts per hour, per day and overall.

    Sketches are mergeable, so later archives can be appended to the same `home` even if they overlap.
    """
    table_path = f"{home or create_unique_folder(spark, 'sketches')}/sensor-sketches"
    sketches_df = estimates.build_hourly_sensor_sketches(read_archive(spark, data_dir))
    sketches_df.write.parquet(table_path, "append")
    return estimates.active_sensors(
        spark.read.schema(sketches_df.schema).parquet(table_path)
    )


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors and locations that account for at least 1% of all rows."""
    return estimates.find_heavy_hitters(read_archive(spark, data_dir))


def sample_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 readings per location."""
    return estimates.sample_by_location(read_archive(spark, data_dir))
