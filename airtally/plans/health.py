"""Jobs that monitor sensor health, data quality and message delivery."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import delivery, fleet, places, quality
from airtally.plans.moments import NOW
from airtally.sources.dataset import read_archive, read_catalog, read_messages
from airtally.streaming.settings import READING_TRIGGER


def sensor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values per sensor and metric, and show how zero-filling biases the mean."""
    return quality.profile_metrics(read_archive(spark, data_dir))


def aqi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose AQI is missing or inconsistent with their PM2.5."""
    return quality.find_aqi_mismatches(read_archive(spark, data_dir))


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatlines: runs of consecutive identical values from a sensor."""
    return quality.detect_flatlines(read_archive(spark, data_dir))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily temperature deviation from its peers in the same location."""
    return quality.compare_to_peers(read_archive(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile window reading counts with point counts per location and day: replays, resends and conflicts."""
    return delivery.reconcile_counts(read_archive(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings that windows would drop under different watermark delays."""
    return delivery.count_late_readings(read_archive(spark, data_dir))


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition."""
    return delivery.find_offset_gaps(read_messages(spark, data_dir))


def topic_partition_load(
    spark: SparkSession, data_dir: str, batch_length: timedelta = READING_TRIGGER
) -> DataFrame:
    """Report topic partition skew and each partition's peak message count per batch."""
    return delivery.summarize_partition_load(
        read_messages(spark, data_dir), batch_length
    )


def sensor_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, future, reset and late timestamps per sensor, along with arrival latency."""
    return delivery.summarize_clock_health(read_archive(spark, data_dir))


def fleet_status(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Classify each sensor as active, silent, never seen or unregistered."""
    return fleet.get_sensor_status(
        read_archive(spark, data_dir), read_catalog(spark, data_dir), now
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in each sensor's readings."""
    return fleet.detect_outages(read_archive(spark, data_dir))


def sensor_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reported locations, their validity intervals and whether they match the catalog."""
    return fleet.get_location_history(
        read_archive(spark, data_dir), read_catalog(spark, data_dir)
    )


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's three nearest neighbours within five kilometres."""
    return places.find_nearest_neighbours(read_catalog(spark, data_dir))
