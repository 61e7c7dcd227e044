"""Time arithmetic in UTC, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pi,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_FULL_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# (pattern, replacement) pairs that expand short ISO-8601 forms. After the first, the date is ten characters long.
_TIMESTAMP_EXPANSIONS = (
    (r"^(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"),
    (r"^(.{10})\z", "$1T00"),
    (r"^(.{11}\d\d)(?![\d:.,])", "$1:00"),
    (r"^(.{11}\d\d)(\d\d)", "$1:$2"),
    (r"^(.{16})(?![\d:.,])", "$1:00"),
    (r"^(.{16})(\d\d)", "$1:$2"),
    (r"^(.{19}),", "$1."),
    (r"^(.{19}(\.\d+)?)\z", "$1Z"),
)


@dataclass(frozen=True)
class Span:
    """A half-open time interval [start, stop)."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.stop.tzinfo is None:
            raise ValueError("both ends of a span need a time zone")

    @classmethod
    def trailing(cls, now: datetime, duration: timedelta) -> "Span":
        return cls(now - duration, now)

    def holds(self, time_col: str) -> Column:
        return (col(time_col) >= self.start) & (col(time_col) < self.stop)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly would return local time."""
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def floor_to_period(period: timedelta, timestamp: datetime) -> datetime:
    """Return the start of the epoch-aligned period containing `timestamp`."""
    return EPOCH + (timestamp - EPOCH) // period * period


def parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def parse_moment(text: str) -> datetime:
    """Parse an ISO-8601 config value into a datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def bucket_index(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing the timestamp."""
    return floor_div(unix_micros(time_col), to_micros(width))


def micros_into(time_col: Column | str, width: timedelta) -> Column:
    """Return the timestamp's offset within its epoch-aligned bucket, in microseconds."""
    return pmod(unix_micros(time_col), lit(to_micros(width)))


def bucket_start(time_col: Column | str, width: timedelta) -> Column:
    return timestamp_micros(unix_micros(time_col) - micros_into(time_col, width))


def bucket_end(time_col: Column | str, width: timedelta | Column) -> Column:
    """Return the exclusive end of the timestamp's epoch-aligned bucket. A Column `width` is in microseconds."""
    width_micros = lit(to_micros(width)) if isinstance(width, timedelta) else width
    epoch_micros = unix_micros(time_col)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, width_micros) + width_micros
    )


def shift_time(time_col: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time_col) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def utc_day(time_col: Column | str) -> Column:
    return date_from_unix_date(bucket_index(time_col, DAY).cast("int"))


def utc_hour(time_col: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return floor_div(micros_into(time_col, DAY), to_micros(HOUR)).cast("int")


def day_angle(time_col: Column | str) -> Column:
    """Return the UTC time of day as an angle from 0 to 2π."""
    return 2 * pi() * micros_into(time_col, DAY) / to_micros(DAY)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, assuming UTC if it has no offset; null if invalid.

    Accepts calendar dates with an optional time (hour to fractional-second precision), with or without separators.
    The format is validated first because Spark's cast also accepts a bare year, or a bare time using today's date.
    """
    expanded = text
    for pattern, replacement in _TIMESTAMP_EXPANSIONS:
        expanded = regexp_replace(expanded, pattern, replacement)
    return try_to_timestamp(
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).otherwise(
            regexp_extract(expanded, _FULL_TIMESTAMP_PATTERN, 0)
        )
    )
