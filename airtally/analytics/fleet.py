"""Fleet analytics: sensor status, outages and location history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lead, lit, when

from airtally.functions.clock import HOUR, MINUTE, seconds_between, shift_time
from airtally.functions.values import has_known_location, null_to_zero
from airtally.operators.readings import (
    clock_is_not_ahead,
    clock_is_not_reset,
    drop_null_keys,
)
from airtally.operators.skew import join_lookup
from airtally.operators.spans import time_bucket_window, aggregate_time_buckets
from airtally.operators.timelines import newest_first, find_runs, build_timelines


def get_sensor_status(
    archive: DataFrame,
    catalog: DataFrame,
    now: datetime,
    inactivity_timeout: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Classify every sensor in the catalog or archive as `unlisted`, `never_seen`, `silent` or `active`."""
    sensor_activity = (
        archive.filter(col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            count_distinct("reading_id").alias("reading_count"),
            F.max("arrived_at").alias("last_heard"),
        )
    )
    catalog_sensors = catalog.select(
        "sensor_id",
        col("location").alias("catalog_location"),
        lit(True).alias("listed"),
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("reading_count").isNull(), "never_seen")
        .when(col("last_heard") < now - inactivity_timeout, "silent")
        .otherwise("active")
    )
    return sensor_activity.join(catalog_sensors, "sensor_id", "full").select(
        "sensor_id",
        "catalog_location",
        null_to_zero("reading_count").alias("reading_count"),
        "last_heard",
        status.alias("status"),
    )


def detect_outages(
    archive: DataFrame, gap_threshold: timedelta = 3 * HOUR
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between a sensor's readings.

    Readings with implausible timestamps are excluded because they would produce false outages.
    """
    has_valid_clock = clock_is_not_ahead() & clock_is_not_reset()
    resumed_at = lead("first_time").over(time_bucket_window("sensor_id"))
    return (
        aggregate_time_buckets(
            drop_null_keys(archive).filter(has_valid_clock),
            ["sensor_id"],
            "event_time",
            gap_threshold,
        )
        .select(
            "sensor_id",
            col("last_time").alias("gap_start"),
            resumed_at.alias("gap_end"),
        )
        .filter(col("gap_end") > shift_time("gap_start", gap_threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def get_location_history(archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the validity intervals of each sensor's reported locations and whether each matches the catalog."""
    location_runs = find_runs(
        build_timelines(archive, ["location"], has_known_location(), [newest_first()]),
        "location",
    )
    catalog_sensors = catalog.select(
        "sensor_id", col("location").alias("catalog_location")
    )
    return join_lookup(
        location_runs, catalog_sensors, ["sensor_id"], "left", sized_by=archive
    ).select(
        "sensor_id",
        col("start_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        "location",
        col("length").alias("reading_count"),
        col("location").eqNullSafe(col("catalog_location")).alias("in_catalog"),
    )
