"""Time series of points: downsampling, reshaping, summaries and rankings.

Series stay in wide format, with one column per field, until all shuffles are done.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, least, lit, max_by, when

from airtally.functions.clock import Span, bucket_end
from airtally.functions.shapes import aggregate_labelled_rows, alias_columns
from airtally.schemas import SERIES_TAGS


def downsample(
    points_df: DataFrame,
    fields: Sequence[str],
    every: timedelta,
    span: Span | None = None,
    by: Sequence[str] = SERIES_TAGS,
    **aggregates: Column,
) -> DataFrame:
    """Compute each field's mean and any extra aggregates per series and non-empty, epoch-aligned bucket.

    `time` is the bucket's end. If `span` is given, points are filtered to it and `time` is capped at `span.stop`.
    """
    if every <= timedelta(0):
        raise ValueError("the bucket width must be positive")
    end_time = bucket_end("event_time", every)
    if span is not None:
        points_df = points_df.filter(span.holds("event_time"))
        end_time = least(end_time, lit(span.stop))
    means = {field: avg(field) for field in fields}
    return points_df.groupBy(*by, end_time.alias("time")).agg(
        *alias_columns(means | aggregates)
    )


def unpivot_fields(
    wide_df: DataFrame, fields: Sequence[str], by: Sequence[str] = SERIES_TAGS
) -> DataFrame:
    """Unpivot to one row per field, with the tags, `field`, `time` and `value` followed by any remaining columns."""
    other_cols = [
        name for name in wide_df.columns if name not in (*by, "time", *fields)
    ]
    return wide_df.unpivot(
        [*by, "time", *other_cols], list(fields), "field", "value"
    ).select(*by, "field", "time", "value", *other_cols)


def last_not_null(value_col: str, time_col: str) -> Column:
    """Aggregate to the latest non-null value. A plain `max_by` would return null if the latest value is null."""
    return max_by(value_col, when(col(value_col).isNotNull(), col(time_col)))


def summarise_series(
    wide_df: DataFrame, fields: Sequence[str], by: Sequence[str] = SERIES_TAGS
) -> DataFrame:
    """Compute the count, mean, sum, max, min and latest value per series and field, as shown in a chart legend."""
    summaries = {
        field: {
            "value_count": count(field),
            "mean_value": avg(field),
            "sum_value": F.sum(field),
            "max_value": F.max(field),
            "min_value": F.min(field),
            "last_value": last_not_null(field, "time"),
        }
        for field in fields
    }
    return aggregate_labelled_rows(wide_df, by, "field", summaries)


def descending_sort_keys(value: Column) -> list[Column]:
    """Return ascending sort keys that order `value` descending. NaN sorts first, as in Spark's descending order."""
    return [~isnan(value), -value]
