"""Incremental hourly rollup per location that handles new, late and corrected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from airtally.functions.clock import HOUR, bucket_start
from airtally.functions.shapes import explode_labelled_rows, union_all
from airtally.functions.values import finite
from airtally.operators.readings import (
    READING_KEY,
    drop_null_keys,
    fill_missing_location,
)
from airtally.operators.skew import join_lookup
from airtally.sources import periods
from airtally.sources.scratch import materialize
from airtally.sources.tables import WRITE_ORDER, KeyedTable, TableSpec

_VALUES = ("temperature", "pm2_5", "aqi")

LEDGER_TABLE = TableSpec(
    schema=(
        "sensor_id string, event_time timestamp, reading_id bigint, location string, "
        "temperature double, pm2_5 double, aqi double"
    ),
    key=READING_KEY,
    version=("reading_id",),
    time="event_time",
    period=HOUR,
)

HOURLY_TABLE = TableSpec(
    schema=(
        "location string, hour_start timestamp, reading_count bigint, avg_temperature double, min_temperature double, "
        "max_temperature double, avg_pm2_5 double, avg_aqi double"
    ),
    key=("hour_start", "location"),
    version=WRITE_ORDER,
    time="hour_start",
    deleted_when="reading_count = 0",
)


class HourlyRollup:
    """Hourly aggregates (`hours`) and their source readings (`ledger`), kept to recompute min/max after corrections."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.ledger = KeyedTable(spark, f"{root}/ledger", LEDGER_TABLE)
        self.hours = KeyedTable(spark, f"{root}/hours", HOURLY_TABLE)

    def load(self, batch_df: DataFrame) -> None:
        """Upsert a batch of archive rows and recompute the affected (location, hour) groups.

        The load is idempotent. The ledger is written last, so an interrupted load is also safe to retry.
        """
        readings = _with_hour(fill_missing_location(drop_null_keys(batch_df)))
        versions = union_all(
            readings.withColumn("is_new", lit(True)), self.earlier_readings(readings)
        )
        self.hours.upsert(_get_affected_hours(versions))
        self.ledger.upsert(
            readings, periods.choose_partition_granularity(readings, "event_time")
        )
        for table in (self.hours, self.ledger):
            table.tidy()

    def earlier_readings(self, readings: DataFrame) -> DataFrame:
        """Return existing ledger rows in the same hours as `readings`, scanning only the matching partitions."""
        affected_hours = materialize(
            _with_hour(readings).select("hour_start").distinct(), "touched-hours"
        )
        candidates = self.ledger.versions(
            ranges=periods.to_time_ranges(affected_hours, "hour_start")
        )
        return join_lookup(_with_hour(candidates), affected_hours, ["hour_start"])

    def read(self) -> DataFrame:
        return self.hours.read()


def _with_hour(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_start", bucket_start("event_time", HOUR))


def _get_affected_hours(versions: DataFrame) -> DataFrame:
    """Re-aggregate groups with new versions, including a reading's previous location, which may now be empty."""
    readings = versions.groupBy(*READING_KEY, "hour_start").agg(
        max_by(
            struct("location", *(finite(name).alias(name) for name in _VALUES)),
            "reading_id",
        ).alias("current"),
        max_by("location", when(isnull("is_new"), col("reading_id"))).alias(
            "earlier_location"
        ),
        bool_or("is_new").alias("is_touched"),
    )
    columns_by_role = {
        "entered": {name: col(f"current.{name}") for name in ("location", *_VALUES)},
        "left": {"location": when(col("is_touched"), col("earlier_location"))}
        | dict.fromkeys(_VALUES, lit(None).cast("double")),
    }
    return (
        readings.select(
            "hour_start", "is_touched", explode_labelled_rows("role", columns_by_role)
        )
        .filter(isnotnull("location"))
        .groupBy("location", "hour_start")
        .agg(
            bool_or("is_touched").alias("is_touched"),
            count_if(col("role") == "entered").alias("reading_count"),
            avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("pm2_5").alias("avg_pm2_5"),
            avg("aqi").alias("avg_aqi"),
        )
        .filter("is_touched")
    )
