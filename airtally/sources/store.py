"""The store: the reading and window tables that the processor writes and the dashboard reads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, max_by, struct, when

from airtally.functions.clock import HOUR
from airtally.functions.rules import DEFAULT_RULES, Rules
from airtally.functions.shapes import union_all
from airtally.functions.values import null_to_zero
from airtally.operators.messages import ARRIVAL_ORDER, decode_valid_readings
from airtally.operators.readings import POINT_KEY, to_points, get_point_versions
from airtally.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WINDOW_VALUE_COLUMNS,
    WindowConfig,
    archive_windows,
)
from airtally.schemas import METRICS, double_columns_ddl
from airtally.sources import periods
from airtally.sources.frames import held, run_concurrently
from airtally.sources.line_sinks import export_line_files
from airtally.sources.measurements import READING_MEASUREMENT, WINDOW_MEASUREMENT
from airtally.sources.tables import WRITE_ORDER, KeyedTable, TableSpec

RETENTION = timedelta(days=7)
POINT_COLUMNS = ("sensor_id", "location", "event_time", *METRICS, "is_anomaly")

# A point comes from a message or from the archive. Archived points have no topic position, so messages take precedence.
# A repair is stored as a revision of the version it fixes.
READING_TABLE = TableSpec(
    schema=(
        f"sensor_id string, location string, event_time timestamp, {double_columns_ddl(METRICS)}, is_anomaly int, "
        "arrived_at timestamp, msg_partition bigint, msg_offset bigint, reading_id bigint, revision int"
    ),
    key=POINT_KEY,
    version=(*ARRIVAL_ORDER, "reading_id", "revision"),
    time="event_time",
    period=HOUR,
    counted=(*ARRIVAL_ORDER, "reading_id"),
)

WINDOW_TABLE = TableSpec(
    schema=(
        f"location string, window_end timestamp, {double_columns_ddl(WINDOW_VALUE_COLUMNS)}, anomaly_count bigint, reading_count bigint"
    ),
    key=("window_end", "location"),
    version=WRITE_ORDER,
    time="window_end",
    period=HOUR,
)

HOURLY_POINT_TABLE = TableSpec(
    schema=(
        f"sensor_id string, location string, time timestamp, {double_columns_ddl(METRICS)}, "
        "point_count bigint, anomaly_count bigint"
    ),
    key=("time", "sensor_id", "location"),
    version=("point_count",),
    time="time",
)


class Store:
    """The `readings` and `windows` tables, stored under `root` unless their paths are overridden."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        readings: str | None = None,
        windows: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.readings = KeyedTable(spark, readings or f"{root}/readings", READING_TABLE)
        self.windows = KeyedTable(spark, windows or f"{root}/windows", WINDOW_TABLE)

    def load_archive(self, archive: DataFrame, rules: Rules = DEFAULT_RULES) -> int:
        """Upsert every version of every archived reading. No shuffle is required."""
        versions = get_point_versions(archive, rules).select(
            *POINT_COLUMNS, "reading_id"
        )
        return self.readings.upsert(
            versions, periods.choose_partition_granularity(archive, "event_time")
        )

    def merge_messages(self, messages: DataFrame, rules: Rules = DEFAULT_RULES) -> int:
        """Upsert a topic dump. New files are written only to the affected partitions."""
        with held(to_points(decode_valid_readings(messages), rules)) as points:
            return self.readings.upsert(
                points, periods.choose_partition_granularity(points, "event_time")
            )

    def rebuild_windows(
        self,
        archive: DataFrame,
        window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Recompute and replace the window table from the full archive, including late-arriving readings."""
        windows = archive_windows(archive, window_config, rules)
        self.windows.replace(
            windows, periods.choose_partition_granularity(archive, "event_time")
        )

    def fill(
        self,
        archive: DataFrame,
        window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Build both tables from the archive."""
        run_concurrently(
            self.spark,
            lambda: self.load_archive(archive, rules),
            lambda: self.rebuild_windows(archive, window_config, rules),
        )

    def export_lines(self, folder: str) -> int:
        """Export both tables as line protocol under an unused `folder` and return the number of lines."""
        point_count = export_line_files(
            READING_MEASUREMENT.encode(self.readings.read()), f"{folder}/readings"
        )
        return point_count + export_line_files(
            WINDOW_MEASUREMENT.encode(self.windows.read()), f"{folder}/windows"
        )

    def inventory(self) -> DataFrame:
        """Count the stored points, stored windows, and the readings and anomalies in those windows, per location."""
        points = self.readings.read().select("location", "event_time")
        return (
            union_all(points, self.windows.read())
            .groupBy("location")
            .agg(
                count("event_time").alias("point_count"),
                count("window_end").alias("window_count"),
                null_to_zero(F.sum("reading_count")).alias("window_readings"),
                null_to_zero(F.sum("anomaly_count")).alias("window_anomalies"),
            )
        )

    def points_with_origin(self) -> DataFrame:
        """Return the current points with their `origin`: `inserted` or `replaced` by a message, or `kept` unchanged."""
        from_message = col("msg_offset").isNotNull()
        origin = (
            when(bool_and(from_message), "inserted")
            .when(bool_or(from_message), "replaced")
            .otherwise("kept")
        )
        latest_values = max_by(
            struct(*METRICS, "is_anomaly"), struct(*READING_TABLE.version)
        )
        return (
            self.readings.versions()
            .groupBy(*POINT_KEY)
            .agg(latest_values.alias("values"), origin.alias("origin"))
            .select("sensor_id", "location", "event_time", "values.*", "origin")
        )

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Remove points and windows older than `retention` from both tables."""
        if retention <= timedelta(0):
            raise ValueError("the retention period must be positive")
        cutoff = now - retention
        run_concurrently(
            self.spark,
            lambda: self.readings.expire(cutoff),
            lambda: self.windows.expire(cutoff),
        )
