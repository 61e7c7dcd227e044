"""Model the daily cycle as a 24-hour sinusoid: `base + sin_weight * sin(x) + cos_weight * cos(x)`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    lit,
    sin,
    sqrt,
)

from airtally.functions.clock import day_angle, utc_hour
from airtally.functions.values import is_finite
from airtally.operators.readings import get_current_readings

MIN_HOURS = 12


def fit_daily_cycles(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Fit a least-squares sinusoid for each key whose rows cover at least `MIN_HOURS` distinct hours of the day.

    The normal equations need only covariances, so all keys are fitted in one aggregation, regardless of their size.
    """
    terms = df.select(
        key_col,
        col(value_col).alias("y"),
        sin(day_angle(time_col)).alias("s"),
        cos(day_angle(time_col)).alias("c"),
        call_function("shiftleft", lit(1), utc_hour(time_col)).alias("hour_bit"),
    )
    moments = terms.groupBy(key_col).agg(
        count("*").alias("reading_count"),
        bit_count(bit_or("hour_bit")).alias("hours"),
        *(avg(name).alias(name) for name in "ysc"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("ss", "cc", "sc", "sy", "cy", "yy")
        ),
    )
    ss, cc, sc, sy, cy, yy = map(col, ("ss", "cc", "sc", "sy", "cy", "yy"))
    determinant = ss * cc - sc * sc
    sin_weight = (sy * cc - cy * sc) / determinant
    cos_weight = (cy * ss - sy * sc) / determinant
    return moments.filter(col("hours") >= MIN_HOURS).select(
        key_col,
        "reading_count",
        (col("y") - sin_weight * col("s") - cos_weight * col("c")).alias("base"),
        sin_weight.alias("sin_weight"),
        cos_weight.alias("cos_weight"),
        sqrt(greatest(yy - sin_weight * sy - cos_weight * cy, lit(0.0))).alias("rmse"),
    )


def evaluate_daily_cycle(timestamp: Column) -> Column:
    """Evaluate the sinusoid at `timestamp` using the coefficient columns from `fit_daily_cycles`."""
    return (
        col("base")
        + col("sin_weight") * sin(day_angle(timestamp))
        + col("cos_weight") * cos(day_angle(timestamp))
    )


def fit_sensor_cycles(archive: DataFrame, metric: str = "temperature") -> DataFrame:
    """Fit the daily cycle of `metric` for each sensor."""
    return fit_daily_cycles(
        get_current_readings(archive).filter(is_finite(metric)),
        "sensor_id",
        "event_time",
        metric,
    )
