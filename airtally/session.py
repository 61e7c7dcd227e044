"""Spark session creation and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect job results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has statistics, so time-range filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late readings create many small files. Their default 4 MB open cost makes Spark pack large files into few tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a week of hourly partitions is faster on the driver than in a job with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Every micro-batch runs the same plans; these settings let all streams in the application share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "airtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
