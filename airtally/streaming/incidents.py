"""Sessionize each location's anomalies into incidents, separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import bucket_index, shift_time
from airtally.functions.rules import DEFAULT_RULES, Rules, is_anomalous
from airtally.functions.shapes import union_all
from airtally.operators.messages import decode_valid_readings
from airtally.operators.readings import fill_missing_location
from airtally.operators.skew import join_lookup
from airtally.sources.frames import held
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.carry import BatchState, start_stateful_query
from airtally.streaming.runner import RunConfig
from airtally.streaming.timeliness import DEFAULT_TIMELINESS, TimelinessPolicy

SESSION_GAP = timedelta(minutes=2)

# An incident's partial aggregate for one sensor. One row per sensor gives a distinct count without collecting IDs.
_PARTIAL_INCIDENT_SCHEMA = "location string, sensor_id string, start_time timestamp, end_time timestamp, anomaly_count bigint"

# A late anomaly can move an open incident's start or merge two incidents; the old key then gets a zero-count tombstone.
INCIDENT_TABLE = TableSpec(
    schema=(
        "location string, start_time timestamp, end_time timestamp, anomaly_count bigint, sensor_count bigint, "
        "batch_id bigint"
    ),
    key=("start_time", "location"),
    version=("batch_id",),
    time="start_time",
    deleted_when="anomaly_count = 0",
)


def start_incidents(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    gap: timedelta = SESSION_GAP,
    timeliness: TimelinessPolicy = DEFAULT_TIMELINESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a table of incidents, including open ones. An incident ends when no anomaly follows within `gap`.

    Anomalies dated too far in the future, or behind the watermark derived from earlier batches, are recorded as
    skipped. An incident is evicted from the state once only anomalies behind the watermark could extend it.
    """

    def process_batch(batch_df: DataFrame, state: BatchState) -> None:
        state_df = state.load()
        watermark = state_df.agg(
            shift_time(F.max("end_time"), -timeliness.lateness)
        ).scalar()
        open_df = state_df.filter(shift_time("end_time", gap) >= watermark)
        is_on_time = ~timeliness.is_ahead() & coalesce(
            col("event_time") >= watermark, lit(True)
        )
        timeliness.record(batch_df.filter(~is_on_time), state.batch_id)
        with held(
            _aggregate_by_time_bucket(
                union_all(batch_df.filter(is_on_time), open_df), gap
            )
        ) as partials_df:
            merged_df = state.save(_merge_into_incidents(partials_df, gap))
        tombstones_df = open_df.select(
            "location", "start_time", lit(0).alias("anomaly_count")
        )
        updates_df = _summarise_incidents(union_all(merged_df, tombstones_df))
        table.upsert_batch(
            updates_df.withColumn("batch_id", lit(state.batch_id)), state.batch_id
        )

    event_time = col("event_time")
    anomalies_df = (
        fill_missing_location(decode_valid_readings(messages))
        .filter(is_anomalous(rules))
        .select(
            "location",
            "sensor_id",
            "arrived_at",
            event_time,
            event_time.alias("start_time"),
            event_time.alias("end_time"),
        )
        .withColumn("anomaly_count", lit(1))
    )
    return start_stateful_query(
        anomalies_df, _PARTIAL_INCIDENT_SCHEMA, process_batch, run
    )


def _aggregate_by_time_bucket(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate into `gap`-wide time buckets, since rows that start in the same bucket belong to one incident."""
    return partials_df.groupBy(
        "location", bucket_index("start_time", gap).alias("cell"), "sensor_id"
    ).agg(
        F.min("start_time").alias("first_time"),
        F.max("end_time").alias("last_time"),
        F.sum("anomaly_count").alias("anomaly_count"),
    )


def _merge_into_incidents(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each location's buckets into incidents. Windows run over one row per bucket, not per anomaly or sensor."""
    location_window = Window.partitionBy("location").orderBy("cell")
    previous_end = F.max("last_time").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_incident_start = previous_end.isNull() | (
        col("first_time") > shift_time(previous_end, gap)
    )
    incident_lookup_df = (
        partials_df.groupBy("location", "cell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("opening", when(is_incident_start, col("first_time")))
        .withColumn("start_time", F.max("opening").over(location_window))
        .withColumn(
            "end_time",
            F.max("last_time").over(Window.partitionBy("location", "start_time")),
        )
        .select("location", "cell", "start_time", "end_time")
    )
    return (
        join_lookup(partials_df, incident_lookup_df, ["location", "cell"])
        .groupBy("location", "sensor_id", "start_time", "end_time")
        .agg(F.sum("anomaly_count").alias("anomaly_count"))
    )


def _summarise_incidents(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("location", "start_time").agg(
        F.max("end_time").alias("end_time"),
        F.sum("anomaly_count").alias("anomaly_count"),
        count("sensor_id").alias("sensor_count"),
    )
