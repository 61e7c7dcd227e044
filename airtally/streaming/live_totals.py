"""Streaming updates of the dashboard's summary metrics, computed directly from the topic."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airtally.analytics.dashboard import CURRENT_SPAN, STAT_PANELS, TOTALS_SPAN
from airtally.functions.clock import (
    EPOCH,
    MINUTE,
    Span,
    bucket_index,
    from_micros,
    shift_time,
)
from airtally.functions.rules import DEFAULT_RULES, Rules
from airtally.functions.values import null_to_zero
from airtally.operators.messages import ARRIVAL_ORDER, decode
from airtally.operators.readings import POINT_KEY, to_points
from airtally.operators.versions import latest
from airtally.sources import files, scratch
from airtally.sources.frames import held, in_few_files, create_small_df
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.runner import RunConfig

_POINT_SCHEMA = (
    "event_time timestamp, sensor_id string, location string, temperature double, aqi double, is_anomaly int, "
    "arrived_at timestamp, msg_partition bigint, msg_offset bigint"
)

LIVE_TOTALS_TABLE = TableSpec(
    schema=(
        "as_of timestamp, reading_count bigint, anomaly_count bigint, mean_temperature double, mean_aqi double, "
        "batch_id bigint"
    ),
    key=("as_of",),
    version=("batch_id",),
    time="as_of",
)


class RecentPoints:
    """The last hour's points, partitioned by minute, with cached aggregates for unchanged partitions.

    Raw points are retained because a correction replaces a point that was already counted. A partition is reread only
    if it gains points or contains a range boundary. The cache holds at most 60 rows and is rebuilt after a restart.
    """

    def __init__(self, spark: SparkSession, run: RunConfig) -> None:
        self.spark = spark
        self.run = run
        self.folder = scratch.create_unique_folder(
            spark, "points", parent=_get_recent_points_root(run)
        )
        self.sums: dict[int, Row] = {}

    def add(self, points: DataFrame) -> None:
        with in_few_files(
            points.withColumn("minute", _minute_bucket()), col("minute")
        ) as (output_df, count):
            if not count:
                return
            observation = Observation()
            invalidated_minutes = collect_set(
                when(col("minute").isin(list(self.sums)), col("minute"))
            )
            output_df.observe(
                observation, invalidated_minutes.alias("minutes")
            ).write.parquet(self.folder, "append", partitionBy="minute")
        for minute in observation.get["minutes"]:
            del self.sums[minute]

    def figures(self, as_of: datetime) -> tuple[int, int, float | None, float | None]:
        """Return the four summary metrics at `as_of` and delete expired partitions. `as_of` must be non-decreasing."""
        first_minute, current_start, last_minute = boundaries = [
            _to_epoch_minute(as_of - lookback)
            for lookback in (TOTALS_SPAN, CURRENT_SPAN, 0 * MINUTE)
        ]
        minute_sums = {
            minute: row
            for minute, row in self.sums.items()
            if minute > first_minute and minute not in boundaries
        }
        paths_to_read = []
        for path, minute in _list_minute_folders(self.spark, self.run).items():
            if minute < first_minute:
                scratch.discard(self.spark, path)
            elif minute <= last_minute and minute not in minute_sums:
                paths_to_read.append(path)
        minute_sums |= self.read_sums(paths_to_read, as_of) if paths_to_read else {}
        self.sums = {
            minute: row
            for minute, row in minute_sums.items()
            if minute not in boundaries
        }

        def sum_since(name: str, start_minute: int) -> float:
            return sum(
                row[name] or 0
                for minute, row in minute_sums.items()
                if minute >= start_minute
            )

        current_count = sum_since("current_count", current_start)
        means = (
            sum_since(name, current_start) / current_count if current_count else None
            for name in ("temperature", "aqi")
        )
        return (
            sum_since("reading_count", first_minute),
            sum_since("anomaly_count", first_minute),
            *means,
        )

    def read_sums(self, folders: Collection[str], as_of: datetime) -> dict[int, Row]:
        """Deduplicate the points in `folders` and return per-minute aggregates for the metrics at `as_of`."""
        in_hour, is_current = (
            Span.trailing(as_of, lookback).holds("event_time")
            for lookback in (TOTALS_SPAN, CURRENT_SPAN)
        )
        points = latest(
            self.spark.read.schema(_POINT_SCHEMA).parquet(*folders).filter(in_hour),
            POINT_KEY,
            ARRIVAL_ORDER,
        )
        sums = points.groupBy(_minute_bucket().alias("minute")).agg(
            F.count("*").alias("reading_count"),
            F.sum("is_anomaly").alias("anomaly_count"),
            count_if(is_current).alias("current_count"),
            *(
                F.sum(when(is_current, col(name))).alias(name)
                for name in ("temperature", "aqi")
            ),
        )
        return {row.minute: row for row in sums.collect()}


def start_live_totals(
    messages: DataFrame, table: KeyedTable, run: RunConfig, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert the metrics after each batch. `as_of` is the latest arrival time, so sensor clock skew cannot shift it."""
    recent_points, as_of = RecentPoints(
        messages.sparkSession, run
    ), _get_latest_refresh_time(table)

    def refresh_totals(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal as_of
        with held(batch_df):
            as_of = from_micros(
                batch_df.agg(
                    unix_micros(greatest(F.max("arrived_at"), lit(as_of)))
                ).first()[0]
            )
            is_eligible = col("reason").isNull() & (
                col("event_time") >= shift_time("arrived_at", -TOTALS_SPAN)
            )
            recent_points.add(batch_df.filter(is_eligible).drop("reason"))
        if as_of is not None:
            totals_df = create_small_df(
                table.spark,
                [(as_of, *recent_points.figures(as_of), batch_id)],
                LIVE_TOTALS_TABLE.schema,
            )
            table.upsert_batch(totals_df, batch_id)

    columns = (*POINT_KEY, "temperature", "aqi", "is_anomaly", *ARRIVAL_ORDER, "reason")
    return run.each_batch(
        to_points(decode(messages), rules).select(*columns), refresh_totals
    )


def get_latest_totals(table: KeyedTable) -> DataFrame:
    """Return the latest summary metrics as exactly one row."""
    latest_totals = max_by(struct("as_of", *STAT_PANELS), struct("as_of", "batch_id"))
    totals_df = table.versions().agg(latest_totals.alias("figures")).select("figures.*")
    return totals_df.withColumns(
        {name: null_to_zero(name) for name in ("reading_count", "anomaly_count")}
    )


def find_expired_point_folders(table: KeyedTable, run: RunConfig) -> list[str]:
    """Return partition folders past the one-hour retention period that a later run could not delete."""
    as_of = _get_latest_refresh_time(table)
    minute_by_path = _list_minute_folders(table.spark, run) if as_of else {}
    return [
        path
        for path, minute in minute_by_path.items()
        if minute < _to_epoch_minute(as_of - TOTALS_SPAN)
    ]


def _get_latest_refresh_time(table: KeyedTable) -> datetime | None:
    return from_micros(table.versions().agg(unix_micros(F.max("as_of"))).first()[0])


def _get_recent_points_root(run: RunConfig) -> str:
    return f"{run.checkpoint}/recent"


def _list_minute_folders(spark: SparkSession, run: RunConfig) -> dict[str, int]:
    entries = files.list_nested_entries(
        spark, _get_recent_points_root(run), "*", "minute=*"
    )
    return {
        f"{_get_recent_points_root(run)}/{folder}/{name}": int(
            name.removeprefix("minute=")
        )
        for folder, name in entries
    }


def _minute_bucket() -> Column:
    return bucket_index("event_time", MINUTE)


def _to_epoch_minute(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MINUTE
