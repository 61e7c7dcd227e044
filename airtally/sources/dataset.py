"""Readers for the input tables. Each is a Parquet file or directory in the data directory, with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.sources.frames import repartition_if_small
from airtally.sources.topic import FolderTopic

TABLE_SCHEMAS = {
    "sensor_readings": schemas.READINGS_SCHEMA,
    "sensor_messages": schemas.MESSAGES_SCHEMA,
    "device_samples": schemas.SAMPLES_SCHEMA,
    "sensor_catalog": schemas.CATALOG_SCHEMA,
    "sensor_inspections": schemas.INSPECTIONS_SCHEMA,
    "panel_requests": schemas.PANEL_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_stream_path(data_dir: str, table_name: str) -> str:
    """Return the table's path as a brace glob, since a file stream source can only read a single file via a glob."""
    return f"{data_dir}/{{{table_name}.parquet}}"


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_stream_path(data_dir, table_name)
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded readings as received, without validation, anomaly flags, defaults or deduplication."""
    return read_table(spark, data_dir, "sensor_readings")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages recorded from the topic."""
    return read_table(spark, data_dir, "sensor_messages")


def get_recorded_topic(data_dir: str) -> FolderTopic:
    """Return the recorded messages as a topic, for jobs that decode them."""
    return FolderTopic(get_stream_path(data_dir, "sensor_messages"))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw device samples, repartitioning small inputs to parallelize encoding."""
    samples_df = read_table(spark, data_dir, "device_samples")
    return repartition_if_small(
        samples_df, get_stream_path(data_dir, "device_samples"), by="sample_id"
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered sensors and their installation locations."""
    return read_table(spark, data_dir, "sensor_catalog")
