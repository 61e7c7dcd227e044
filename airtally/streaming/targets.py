"""Sinks that the processor's branches upsert their batches into."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.versions import latest
from airtally.sources import files
from airtally.sources.line_sinks import WriteEndpoint, write_line_files
from airtally.sources.measurements import Measurement
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.settings import ProcessorSettings

LINE_FILES_PREFIX = "lines:"
_ENDPOINT_PREFIXES = ("http://", "https://")

# An idempotent writer that takes a batch and its ID and returns the number of points written.
Target = Callable[[DataFrame, int], int]


def get_table_folder(address: str) -> str | None:
    """Return `address` if it refers to a table, or None if it refers to an external store."""
    return (
        None
        if address.startswith((LINE_FILES_PREFIX, *_ENDPOINT_PREFIXES))
        else address
    )


def open_target(
    spark: SparkSession,
    address: str,
    table_spec: TableSpec,
    measurement: Measurement,
    settings: ProcessorSettings,
) -> Target:
    """Return a batch writer for an HTTP endpoint, line protocol files (`lines:<folder>`), or otherwise a table folder."""

    def to_line_protocol(batch_df: DataFrame) -> DataFrame:
        # External stores are last-write-wins, so deduplicate the batch to one line per point.
        version_cols = [name for name in table_spec.version if name in batch_df.columns]
        return measurement.encode(
            latest(batch_df, table_spec.key, version_cols) if version_cols else batch_df
        )

    def write_to_endpoint(batch_df: DataFrame, _: int) -> int:
        return WriteEndpoint(address, settings.token).write(to_line_protocol(batch_df))

    def write_to_files(batch_df: DataFrame, batch_id: int) -> int:
        folder = f"{address.removeprefix(LINE_FILES_PREFIX)}/batch={batch_id}"
        already_written = files.exists(batch_df.sparkSession, f"{folder}/_SUCCESS")
        return (
            to_line_protocol(batch_df).count()
            if already_written
            else write_line_files(to_line_protocol(batch_df), folder)
        )

    if address.startswith(_ENDPOINT_PREFIXES):
        return write_to_endpoint
    if address.startswith(LINE_FILES_PREFIX):
        return write_to_files
    return KeyedTable(spark, address, table_spec, settings.tidy_every).upsert_batch
