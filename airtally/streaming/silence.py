"""Alerts for sensors that have stopped reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import shift_time
from airtally.functions.shapes import union_all
from airtally.operators.messages import decode_valid_readings
from airtally.operators.spans import time_bucket_window, aggregate_time_buckets
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.carry import BatchState, start_stateful_query
from airtally.streaming.runner import RunConfig

SILENCE_TIMEOUT = timedelta(minutes=5)

_GAP_SCHEMA = "sensor_id string, last_heard timestamp, back_at timestamp"

# Resolving an alert sets the version column `back_at`, so the resolved row supersedes the open one.
ALERT_TABLE = TableSpec(
    schema="sensor_id string, last_heard timestamp, alert_at timestamp, back_at timestamp",
    key=("last_heard", "sensor_id"),
    version=("back_at",),
    time="last_heard",
)


def start_silence_alerts(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    patience: timedelta = SILENCE_TIMEOUT,
) -> StreamingQuery:
    """Raise an alert when a sensor sends no valid reading for longer than `patience`; resolve it when readings resume.

    The current time is the latest arrival across all sensors, so alerts are triggered by other sensors' messages.
    Batches must be in arrival order.
    """

    def process_batch(batch_df: DataFrame, state: BatchState) -> None:
        open_gaps = state.load().filter(col("back_at").isNull())
        arrivals = union_all(
            batch_df,
            open_gaps.select("sensor_id", col("last_heard").alias("arrived_at")),
        )
        gaps = state.save(_find_gaps(arrivals, patience)).withColumn(
            "alert_at", shift_time("last_heard", patience)
        )
        current_time, previous_time = (
            df.agg(F.max("last_heard")).scalar() for df in (gaps, open_gaps)
        )
        already_raised = col("back_at").isNull() & coalesce(
            col("alert_at") < previous_time, lit(False)
        )
        table.upsert_batch(
            gaps.filter((col("alert_at") < current_time) & ~already_raised),
            state.batch_id,
        )

    return start_stateful_query(
        decode_valid_readings(messages).select("sensor_id", "arrived_at"),
        _GAP_SCHEMA,
        process_batch,
        run,
    )


def _find_gaps(arrivals: DataFrame, patience: timedelta) -> DataFrame:
    """Return closed gaps longer than `patience`, plus each sensor's open gap with a null `back_at`."""
    next_arrival = lead("first_time").over(time_bucket_window("sensor_id"))
    return (
        aggregate_time_buckets(arrivals, ["sensor_id"], "arrived_at", patience)
        .select(
            "sensor_id",
            col("last_time").alias("last_heard"),
            next_arrival.alias("back_at"),
        )
        .filter(
            col("back_at").isNull()
            | (col("back_at") > shift_time("last_heard", patience))
        )
    )
