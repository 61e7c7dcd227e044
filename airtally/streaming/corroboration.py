"""Distinguish real events from glitches by counting the other sensors in a location with near-simultaneous alarms."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import to_micros, shift_time
from airtally.functions.rules import DEFAULT_RULES, Rules, is_anomalous
from airtally.functions.shapes import explode_labelled_rows, union_all
from airtally.functions.values import has_known_location
from airtally.operators.messages import decode_valid_readings
from airtally.operators.ordered import Ordered
from airtally.operators.readings import POINT_KEY
from airtally.operators.skew import BusyKeys
from airtally.operators.spans import time_bucket_window, aggregate_time_buckets
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.carry import BatchState, start_stateful_query
from airtally.streaming.runner import RunConfig
from airtally.streaming.timeliness import DEFAULT_TIMELINESS, TimelinessPolicy

CORROBORATION_TOLERANCE = timedelta(seconds=60)

_ALARM_SCHEMA = "sensor_id string, location string, event_time timestamp"

# New alarms can only raise `witness_count` and state eviction can only lower it, so the highest count is correct.
ALARM_CORROBORATION_TABLE = TableSpec(
    schema=f"{_ALARM_SCHEMA}, witness_count bigint",
    key=POINT_KEY,
    version=("witness_count",),
    time="event_time",
)


def start_corroboration(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    reach: timedelta = CORROBORATION_TOLERANCE,
    timeliness: TimelinessPolicy = DEFAULT_TIMELINESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Count each alarm's corroborating sensors on arrival, and update the count while later alarms can affect it.

    An alarm within the allowed lateness of the latest one updates the alarms within `reach` of it, whose counts in turn
    depend on the alarms within `reach` of them; anything older is evicted from the state. An alarm that arrives even
    later is still stored, counted against the remaining state. One dated too far in the future is recorded as skipped.
    """

    def process_batch(batch_df: DataFrame, state: BatchState) -> None:
        state_df = state.load()
        eviction_cutoff = state_df.agg(
            shift_time(F.max("event_time"), -timeliness.lateness - 2 * reach)
        ).scalar()
        timeliness.record(batch_df.filter(timeliness.is_ahead()), state.batch_id)
        valid_df = batch_df.filter(~timeliness.is_ahead()).select(*POINT_KEY)
        alarms_df = state.save(
            union_all(
                valid_df, state_df.filter(col("event_time") >= eviction_cutoff)
            ).distinct()
        )
        table.upsert_batch(
            count_corroborating_sensors(alarms_df, reach), state.batch_id
        )

    alarm_stream_df = (
        decode_valid_readings(messages)
        .filter(is_anomalous(rules) & has_known_location())
        .select(*POINT_KEY, "arrived_at")
    )
    return start_stateful_query(alarm_stream_df, _ALARM_SCHEMA, process_batch, run)


def count_corroborating_sensors(
    alarms_df: DataFrame, reach: timedelta = CORROBORATION_TOLERANCE
) -> DataFrame:
    """For each distinct alarm, count the other sensors in its location that raised an alarm within `reach` of it.

    Uses a sweep line to avoid a self-join. A sensor covers the intervals within `reach` of its alarms; each interval
    emits +1 at its start and -1 after its end, so a running sum gives the number of sensors covering any instant.
    """
    previous_time = lag("last_time").over(time_bucket_window("location", "sensor_id"))
    start = greatest(
        unix_micros("first_time") - to_micros(reach),
        unix_micros(previous_time) + to_micros(reach) + 1,
    )
    end = unix_micros("last_time") + to_micros(reach) + 1
    deltas_df = (
        aggregate_time_buckets(
            alarms_df, ["location", "sensor_id"], "event_time", 2 * reach
        )
        .withColumn("begins", start)
        .select(
            "location",
            "sensor_id",
            explode_labelled_rows(
                "change", {1: {"at": col("begins")}, -1: {"at": end}}
            ),
        )
    )
    events_df = union_all(
        deltas_df, alarms_df.withColumn("at", unix_micros("event_time"))
    )
    is_alarm = col("change").isNull()
    ordered_events = Ordered.by(
        events_df,
        ["location"],
        ["at", is_alarm, "sensor_id"],
        BusyKeys.of(alarms_df, ["location"]),
    )
    return (
        ordered_events.running(sums={"vouching": col("change")})
        .rows.filter(is_alarm)
        .select(*POINT_KEY, (col("vouching") - 1).alias("witness_count"))
    )
