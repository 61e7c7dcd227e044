"""Shared model utilities: feature vectors, reproducible training sets and windows over hourly rows."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, lit, timestamp_micros, when

from airtally.functions.clock import HOUR, bucket_index, to_micros
from airtally.functions.values import is_finite

SEED = 7


def feature_vector(features: Sequence[Column | str], missing: float = 0.0) -> Column:
    """Assemble the features into an MLlib vector, replacing null and non-finite values with `missing`."""
    return array_to_vector(array(*_fill_missing(features, missing)))


def linear_score(
    features: Sequence[Column | str], weights: Vector, intercept: float
) -> Column:
    """Score a linear model as a column expression, avoiding per-row vectors and shipping the model to executors."""
    terms = (
        float(weight) * value
        for weight, value in zip(
            weights.toArray(), _fill_missing(features, 0.0), strict=True
        )
    )
    return sum(terms, lit(intercept))


def _fill_missing(features: Sequence[Column | str], missing: float) -> list[Column]:
    values = [
        (col(feature) if isinstance(feature, str) else feature).cast("double")
        for feature in features
    ]
    return [when(is_finite(value), value).otherwise(missing) for value in values]


def clip_to_bounds(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip `value` to the bounds so that a single outlier cannot dominate a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def order_deterministically(examples: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by `keys` for reproducible training, since seeded estimators sample by row position."""
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def epoch_hour() -> Column:
    """Return `event_time` in whole hours since the epoch, aliased as `hour`."""
    return bucket_index("event_time", HOUR).alias("hour")


def hour_start() -> Column:
    return timestamp_micros(col("hour") * to_micros(HOUR))


def hour_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-key range window over hour offsets `start` to `end`. Assumes at most one row per key and hour."""
    return Window.partitionBy(*keys).orderBy("hour").rangeBetween(start, end)
