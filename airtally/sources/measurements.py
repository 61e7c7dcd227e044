"""Map the reading and window tables to and from the line-protocol measurements of an external time-series store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from airtally.functions import line_protocol
from airtally.functions.shapes import alias_columns
from airtally.operators.readings import fill_missing_location
from airtally.operators.series import last_not_null
from airtally.operators.skew import estimate_task_count
from airtally.operators.windows import WINDOW_COUNT_COLUMNS, WINDOW_VALUE_COLUMNS
from airtally.schemas import METRICS, SERIES_TAGS


@dataclass(frozen=True)
class Measurement:
    """Maps a table's columns to line-protocol tags, fields and timestamp."""

    name: str
    tags: tuple[str, ...]
    floats: tuple[str, ...]
    integers: tuple[str, ...]
    time: str

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each row's `series` key, its timestamp as `time_ns`, and the encoded `line`."""
        fields = line_protocol.field_set(self.floats, self.integers)
        return df.withColumn(
            "series", line_protocol.series_key(self.name, self.tags)
        ).withColumns(
            {
                "time_ns": line_protocol.epoch_nanos(self.time).try_cast("bigint"),
                "line": line_protocol.line(col("series"), fields, self.time),
            }
        )

    def content(self) -> Column:
        """Return a parsed line's tags and numeric fields as a struct; null if malformed or of another measurement."""
        tags = {tag: line_protocol.tag_value(tag) for tag in self.tags}
        fields = {
            name: line_protocol.field_value(name)
            for name in self.floats + self.integers
        }
        return when(
            col("is_well_formed") & (col("measurement") == self.name),
            struct(*alias_columns(tags | fields)),
        )

    def has_values(self) -> Column:
        """Return whether the `content` struct, in the column named after this measurement, has any numeric value."""
        return coalesce(
            *(col(self.name)[name] for name in self.floats + self.integers)
        ).isNotNull()

    def decode(self, lines: DataFrame, line_count: int) -> DataFrame:
        """Decode this measurement's `line_count` lines into rows, given their `content` and position (`place`).

        A dump may write each field on a separate line, so lines are merged by tags and time. Missing fields are null.
        The result is range-partitioned by time so that writing it produces few files.
        """
        matching = lines.filter(col("measurement") == self.name)
        matching = fill_missing_location(
            matching.select(f"{self.name}.*", col("time").alias(self.time), "place")
        )
        partitioned = matching.repartitionByRange(
            estimate_task_count(lines.sparkSession, line_count), self.time, *self.tags
        )
        last_values = {
            name: last_not_null(name, "place") for name in self.floats + self.integers
        }
        return partitioned.groupBy(*self.tags, self.time).agg(
            *alias_columns(last_values)
        )


READING_MEASUREMENT = Measurement(
    "sensor_reading", SERIES_TAGS, METRICS, ("is_anomaly",), "event_time"
)
WINDOW_MEASUREMENT = Measurement(
    "sensor_aggregation",
    ("location",),
    WINDOW_VALUE_COLUMNS,
    WINDOW_COUNT_COLUMNS,
    "window_end",
)
