"""The time periods, UTC days or hours, by which tables are partitioned."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lpad,
    sequence,
)

from airtally.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    Span,
    bucket_index,
    utc_day,
    utc_hour,
)

PARTITION_NAMES = {DAY: "day", HOUR: "hour"}

_MAX_SMALL_HOURLY_PARTITIONS = 48
_MIN_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Period:
    """The time range of a partition: a whole `day`, or one `hour` of it."""

    day: date
    hour: int | None = None

    @classmethod
    def parse(cls, folder_name: str) -> "Period":
        """Parse a partition folder name. Dates outside Python's range, which a bad clock can produce, are clamped."""
        day, _, hour = folder_name.partition("=")[2].partition("T")
        try:
            parsed = date.fromisoformat(day)
        except ValueError:
            parsed = date.max if day.startswith("+") else date.min
        return cls(parsed, int(hour) if hour else None)

    @property
    def length(self) -> timedelta:
        return DAY if self.hour is None else HOUR

    @property
    def hours(self) -> range:
        """The hours in this period, as hours since the epoch."""
        first_hour = (self.day - EPOCH.date()) // HOUR + (self.hour or 0)
        return range(first_hour, first_hour + self.length // HOUR)

    @property
    def enclosing(self) -> set["Period"]:
        """The periods that contain this one: itself and its day."""
        return {self, Period(self.day)}

    def meets(self, span: Span) -> bool:
        return self.hours.start * HOUR < span.stop - EPOCH and not self.ends_by(
            span.start
        )

    def ends_by(self, timestamp: datetime) -> bool:
        return self.hours.stop * HOUR <= timestamp - EPOCH


def partition_value(time_col: str, granularity: timedelta) -> Column:
    """Return a row's partition value, such as `2025-07-09` or `2025-07-09T23`."""
    day = utc_day(time_col)
    return (
        day
        if granularity == DAY
        else concat_ws(
            "T", day.cast("string"), lpad(utc_hour(time_col).cast("string"), 2, "0")
        )
    )


def choose_partition_granularity(df: DataFrame, time_col: str) -> timedelta:
    """Choose hourly partitions for a bulk write, or daily ones if hourly would produce many small files."""
    row_count, hour_count = df.agg(
        count(time_col), approx_count_distinct(bucket_index(time_col, HOUR))
    ).first()
    return (
        HOUR
        if hour_count <= _MAX_SMALL_HOURLY_PARTITIONS
        or row_count >= hour_count * _MIN_ROWS_PER_FILE
        else DAY
    )


def find_overlapping_periods(
    periods: Collection[Period], ranges: DataFrame
) -> set[Period]:
    """Return the `periods` that overlap any inclusive `first` to `last` range. Scales to any number of ranges."""
    candidates = list(periods)
    if not candidates:
        return set()
    first_hours, last_hours = (
        expr(f"array({', '.join(str(period.hours[i]) for period in candidates)})")
        for i in (0, -1)
    )
    hour_ranges = ranges.select(
        *(bucket_index(bound, HOUR).alias(bound) for bound in ("first", "last"))
    ).distinct()
    indices = sequence(lit(0), lit(len(candidates) - 1))
    overlapping = F.filter(
        indices,
        lambda i: (first_hours[i] <= col("last")) & (col("first") <= last_hours[i]),
    )
    return {
        candidates[i]
        for (i,) in hour_ranges.select(explode(overlapping)).distinct().collect()
    }


def to_time_ranges(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row's timestamp to a single-instant range for `find_overlapping_periods`."""
    return df.select(col(time_col).alias("first"), col(time_col).alias("last"))
