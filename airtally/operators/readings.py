"""Three views of the reading archive, which contains replays, retries and corrections.

* *Deduplicated readings* feed the window job: one row per transmission.
* *Points* are stored in the reading table: one row per sensor, location and time, with defaults filled in.
* *Current readings* feed the reports: the latest version per sensor and event time, with null metrics preserved.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airtally.functions.clock import DAY, MINUTE, shift_time
from airtally.functions.rules import DEFAULT_RULES, Rules, anomaly_flag
from airtally.functions.values import null_to_zero, location_or_unknown
from airtally.operators.versions import latest, deduplicate_by_key
from airtally.schemas import METRICS

POINT_KEY = ("event_time", "sensor_id", "location")
READING_KEY = ("event_time", "sensor_id")
CLOCK_TOLERANCE = MINUTE
MAX_ARRIVAL_DELAY = 30 * DAY


def drop_null_keys(archive_df: DataFrame) -> DataFrame:
    """Drop rows with a null `sensor_id` or `event_time`."""
    return archive_df.filter(
        col("sensor_id").isNotNull() & col("event_time").isNotNull()
    )


def fill_missing_location(readings_df: DataFrame) -> DataFrame:
    """Replace missing locations with `unknown`."""
    return readings_df.withColumn("location", location_or_unknown())


def clock_is_not_ahead(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Check that the event time is not after the arrival time, allowing `tolerance` for clock drift."""
    return col("event_time") <= shift_time("arrived_at", tolerance)


def clock_is_not_reset() -> Column:
    """Check that a reading arrived within `MAX_ARRIVAL_DELAY`. A longer delay indicates a clock reset."""
    return col("event_time") >= shift_time("arrived_at", -MAX_ARRIVAL_DELAY)


def to_points(readings_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert readings to points. Anomaly rules are evaluated on the raw values, before null metrics become 0."""
    return fill_missing_location(readings_df).withColumns(
        {"is_anomaly": anomaly_flag(rules)} | {m: null_to_zero(m) for m in METRICS}
    )


def deduplicate_readings(archive_df: DataFrame) -> DataFrame:
    """Return one row per `reading_id`.

    Rows that share an id are exact duplicates; `event_time` is in the key to allow predicate pushdown.
    """
    return deduplicate_by_key(drop_null_keys(archive_df), ["reading_id", "event_time"])


def get_point_versions(
    archive_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return to_points(drop_null_keys(archive_df), rules)


def points(archive_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return latest(get_point_versions(archive_df, rules), POINT_KEY, ["reading_id"])


def get_current_readings(archive_df: DataFrame) -> DataFrame:
    return fill_missing_location(
        latest(drop_null_keys(archive_df), READING_KEY, ["reading_id"])
    )
