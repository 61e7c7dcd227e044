"""Derived feeds: deduplicated readings, samples enriched with their location, and the latest reading per sensor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import HOUR, shift_time
from airtally.functions.rules import DEFAULT_RULES, Rules, anomaly_flag
from airtally.functions.shapes import alias_columns, union_all
from airtally.operators.messages import (
    ARRIVAL_ORDER,
    decode_valid_readings,
    with_catalog_location,
)
from airtally.operators.readings import clock_is_not_ahead, drop_null_keys
from airtally.operators.skew import shuffle_parallelism
from airtally.schemas import MEASURED_METRICS, METRICS, double_columns_ddl
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.carry import BatchState, start_stateful_query
from airtally.streaming.runner import RunConfig
from airtally.streaming.timeliness import DEFAULT_TIMELINESS, TimelinessPolicy

DISTINCT_READING_TABLE = TableSpec(
    schema=f"sensor_id string, location string, event_time timestamp, {double_columns_ddl(METRICS)}, first_seen timestamp",
    key=("event_time", "sensor_id", "location", *METRICS),
    version=("first_seen",),
    time="event_time",
    period=HOUR,
)

LATEST_STATE_TABLE = TableSpec(
    schema=(
        f"sensor_id string, reading_id bigint, location string, event_time timestamp, {double_columns_ddl(METRICS)}, "
        "is_anomaly int"
    ),
    key=("sensor_id",),
    version=("event_time", "reading_id"),
    time="event_time",
)

LATEST_MESSAGE_TABLE = TableSpec(
    schema=(
        f"sensor_id string, location string, event_time timestamp, {double_columns_ddl(METRICS)}, is_anomaly int, "
        "arrived_at timestamp, msg_partition bigint, msg_offset bigint"
    ),
    key=("sensor_id",),
    version=("event_time", *ARRIVAL_ORDER),
    time="event_time",
)

ENRICHED_SAMPLES_SCHEMA = (
    "sample_id bigint, sensor_id string, sampled_at timestamp, listed boolean, "
    f"location string, latitude double, longitude double, {double_columns_ddl(MEASURED_METRICS)}"
)


def start_deduplication(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    timeliness: TimelinessPolicy = DEFAULT_TIMELINESS,
) -> StreamingQuery:
    """Append the first occurrence of each reading, evicting state more than the allowed lateness behind the latest.

    No readings are dropped. One that is too late or too far in the future to be tracked in the state is appended on
    every arrival and deduplicated by the table's key. Map-side aggregation collapses retry storms before the shuffle.
    """

    def process_batch(batch_df: DataFrame, state: BatchState) -> None:
        state_df = state.load().filter("is_credible")
        watermark = state_df.agg(
            shift_time(F.max("event_time"), -timeliness.lateness)
        ).scalar()
        retained_df = state_df.filter(col("event_time") >= watermark).withColumn(
            "is_new", lit(False)
        )
        aggregations = {
            "first_seen": F.min("first_seen"),
            "is_new": F.min("is_new"),
            "is_credible": F.max("is_credible"),
        }
        deduplicated_df = state.save(
            union_all(batch_df, retained_df)
            .groupBy(*key)
            .agg(*alias_columns(aggregations))
        )
        table.upsert_batch(deduplicated_df.filter("is_new"), state.batch_id)

    key = DISTINCT_READING_TABLE.key
    state_columns = {
        "first_seen": col("arrived_at"),
        "is_new": lit(True),
        "is_credible": ~timeliness.is_ahead(),
    }
    state_schema = (
        f"{DISTINCT_READING_TABLE.schema}, is_new boolean, is_credible boolean"
    )
    return start_stateful_query(
        decode_valid_readings(messages).select(*key, *alias_columns(state_columns)),
        state_schema,
        process_batch,
        run,
    )


def start_enrichment(
    samples_df: DataFrame,
    catalog_df: DataFrame,
    path: str,
    run: RunConfig,
    sized_by: DataFrame | None = None,
) -> StreamingQuery:
    """Enrich each sample with its catalog location and append it to the Parquet table at `path`, exactly once.

    `sized_by` optionally provides historical samples for detecting hot sensors.
    """
    return run.append_to(with_catalog_location(samples_df, catalog_df, sized_by), path)


def start_latest_state(
    readings_df: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert each sensor's latest reading. Future-dated readings are ignored, as they would block later updates."""
    reading_struct = struct(*table.layout.version, "location", *METRICS)
    latest_df = (
        drop_null_keys(readings_df)
        .filter(clock_is_not_ahead())
        .groupBy("sensor_id")
        .agg(F.max(reading_struct).alias("newest"))
        .select("sensor_id", "newest.*")
        .withColumn("is_anomaly", anomaly_flag(rules))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark fails to cache a batch whose plan still reports the aggregation's sort order; coalesce clears it.
        table.upsert_batch(
            batch_df.coalesce(shuffle_parallelism(batch_df.sparkSession)), batch_id
        )

    return run.each_batch(latest_df, upsert_batch, "update")


def start_latest_messages(
    messages: DataFrame, table: KeyedTable, run: RunConfig, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Decode the topic's messages and upsert each sensor's latest reading."""
    return start_latest_state(decode_valid_readings(messages), table, run, rules)
