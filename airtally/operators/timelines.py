"""Time-ordered current readings per sensor, and detection of runs of equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from airtally.operators.ordered import Ordered
from airtally.operators.readings import get_current_readings, drop_null_keys


def newest_first() -> Column:
    """Return a sort key for reverse chronological order."""
    return -unix_micros("event_time")


def build_timelines(
    archive_df: DataFrame,
    columns: Sequence[Column | str],
    condition: Column | None = None,
    order: Sequence[Column | str] = ("event_time",),
    growth: int = 1,
) -> Ordered:
    """Select `columns` from the current readings that match `condition`, sorted by `order` within each sensor.

    `growth` is the number of rows that later steps produce per reading.
    """

    def select_readings(versions_df: DataFrame) -> DataFrame:
        readings_df = get_current_readings(versions_df)
        return (
            readings_df if condition is None else readings_df.filter(condition)
        ).select("sensor_id", "event_time", *columns)

    return Ordered.by(
        drop_null_keys(archive_df),
        ["sensor_id"],
        order,
        prepare=select_readings,
        growth=growth,
    )


def find_runs(reversed_timelines: Ordered, value_col: str) -> DataFrame:
    """Return one row per run of consecutive equal `value_col` values. Timelines must be ordered by `newest_first`.

    Each row has `start_time`, `end_time`, `length` and `next_time` (of the first reading after the run, or null).
    Reverse chronological order lets one pass find both the end of a run and the reading after it.
    """
    with_next = reversed_timelines.with_order_columns().with_previous(
        next_time="event_time", next_value=value_col
    )
    is_run_end = col("next_time").isNull() | ~col(value_col).eqNullSafe(
        col("next_value")
    )
    run_end = struct(col("event_time").alias("end_time"), "next_time")
    with_run_ids = with_next.running(
        sums={"run": is_run_end.cast("long")},
        nearest={"_end": when(is_run_end, run_end)},
    )
    return with_run_ids.last_rows("run").select(
        *reversed_timelines.keys,
        value_col,
        col("event_time").alias("start_time"),
        "_end.end_time",
        "length",
        "_end.next_time"
    )
