"""Time bucketing to find adjacent events per key without sorting individual events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clock import bucket_index
from airtally.functions.shapes import alias_columns


def aggregate_time_buckets(
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    width: timedelta,
    **aggregates: Column
) -> DataFrame:
    """Compute `first_time`, `last_time` and any `aggregates` per key and non-empty, epoch-aligned bucket of `width`.

    A gap longer than `width` always falls between two buckets. The bucket count per key is bounded by the time range
    regardless of the event rate, so a window over the buckets (`time_bucket_window`) stays small.
    """
    return (
        events_df.groupBy(*keys, bucket_index(time, width).alias("cell"))
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            *alias_columns(aggregates)
        )
        .drop("cell")
    )


def time_bucket_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("first_time")
