"""Time series views of the full history: unpivoting, counts, downsampling, resampling and smoothing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.functions import clock
from airtally.functions.clock import DAY, HOUR, MINUTE
from airtally.functions.shapes import (
    aggregate_labelled_rows,
    alias_columns,
    explode_labelled_rows,
)
from airtally.functions.values import finite, is_finite, null_to_zero
from airtally.operators import series
from airtally.operators.ordered import Ordered
from airtally.operators.readings import get_current_readings
from airtally.operators.skew import BusyKeys
from airtally.operators.spans import time_bucket_window, aggregate_time_buckets
from airtally.operators.timelines import build_timelines
from airtally.schemas import METRICS, SERIES_TAGS
from airtally.sources.scratch import materialize

POINT_FIELDS = (*METRICS, "is_anomaly")

# The EWMA is summed over periods of this many half-lives. A reading one full period old has a weight below 1e-77.
_HALF_LIVES_PER_PERIOD = 256
_PERIOD_OFFSETS = (0, 1)


def unpivot_points(points: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Unpivot to one row per point and field, with the point's chronological `position` in its series.

    `sized_by` is an optional DataFrame for skew detection that is cheaper to count than `points` and has at least as
    many rows for every sensor.
    """
    wide = points.withColumn("is_anomaly", col("is_anomaly").cast("double"))
    wide = wide.select(*SERIES_TAGS, col("event_time").alias("time"), *POINT_FIELDS)
    hot_keys = BusyKeys.of(points if sized_by is None else sized_by, ["sensor_id"])
    numbered = Ordered.by(wide, SERIES_TAGS, ["time"], hot_keys).running(
        sums={"position": lit(1)}
    )
    return series.unpivot_fields(numbered.rows, POINT_FIELDS)


def series_sizes(points: DataFrame) -> DataFrame:
    """Return each series' point count and first and last timestamps, along with the overall point count."""
    sizes = points.groupBy(*SERIES_TAGS).agg(
        F.count("*").alias("point_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    sizes = materialize(sizes, "series-sizes")
    return sizes.withColumn("total_points", sizes.agg(F.sum("point_count")).scalar())


def get_latest_values(archive: DataFrame) -> DataFrame:
    """Return the latest non-null value for each sensor and metric."""
    latest_aggs = {
        metric: {
            "time": F.max(when(col(metric).isNotNull(), col("event_time"))),
            "value": series.last_not_null(metric, "event_time"),
        }
        for metric in METRICS
    }
    return aggregate_labelled_rows(
        get_current_readings(archive), ["sensor_id"], "field", latest_aggs
    )


def aggregate_hourly_points(points: DataFrame, every: timedelta = HOUR) -> DataFrame:
    """Roll up points into hourly means and counts per series, small enough to retain after the points expire."""
    return series.downsample(
        points,
        METRICS,
        every,
        point_count=F.count("*"),
        anomaly_count=F.sum("is_anomaly"),
    )


def compute_location_means(archive: DataFrame, every: timedelta) -> DataFrame:
    """Compute means per location and time bucket, ignoring null and non-finite values."""
    readings = get_current_readings(archive).withColumns(
        {metric: finite(metric) for metric in METRICS}
    )
    count_aggs = {
        "reading_count": F.count("*"),
        "sensor_count": count_distinct("sensor_id"),
    }
    return series.downsample(readings, METRICS, every, by=["location"], **count_aggs)


def downsample_m4(
    archive: DataFrame, metric: str, every: timedelta = HOUR
) -> DataFrame:
    """Keep the first, last, minimum and maximum reading per sensor and bucket (M4), preserving a line chart's shape.

    Ties for the minimum or maximum resolve to the earliest reading.
    """
    time, value = col("event_time"), col(metric)
    m4_aggs = {
        "first_time": F.min(time),
        "first_value": min_by(value, time),
        "last_time": F.max(time),
        "last_value": max_by(value, time),
        "min_time": F.min(struct(value, time))["event_time"],
        "min_value": F.min(value),
        "max_time": F.min(struct(-value, time))["event_time"],
        "max_value": F.max(value),
    }
    readings = get_current_readings(archive).filter(is_finite(metric))
    buckets = readings.groupBy(
        clock.bucket_start(time, every).alias("bucket_start"), "sensor_id"
    ).agg(*alias_columns(m4_aggs))
    return buckets.select("sensor_id", "bucket_start", *m4_aggs)


def resample(
    archive: DataFrame,
    metric: str,
    step: timedelta = 15 * MINUTE,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Resample each sensor's `metric` to a regular grid, interpolating linearly across gaps of up to `max_gap`.

    Only the first and last reading between two grid times can be adjacent to either, so the rest are discarded.
    """
    readings = get_current_readings(archive).filter(is_finite(metric))
    endpoint_aggs = {
        "first_value": min_by(metric, "event_time"),
        "last_value": max_by(metric, "event_time"),
    }
    window_spec = time_bucket_window("sensor_id")
    buckets = aggregate_time_buckets(
        readings, ["sensor_id"], "event_time", step, **endpoint_aggs
    ).withColumns(
        {
            "next_time": lead("first_time").over(window_spec),
            "next_value": lead("first_value").over(window_spec),
        }
    )

    # Each bucket covers the grid times from its first reading (inclusive) to the next bucket's first (exclusive).
    step_micros = clock.to_micros(step)
    gap_micros = clock.micros_between("last_time", "next_time")
    can_interpolate = gap_micros <= clock.to_micros(max_gap)
    end_micros = when(can_interpolate, unix_micros("next_time") - 1).otherwise(
        unix_micros("first_time")
    )
    first_step = -clock.floor_div(-unix_micros("first_time"), step_micros)
    last_step = clock.floor_div(end_micros, step_micros)
    grid = buckets.withColumn(
        "step", explode(when(first_step <= last_step, sequence(first_step, last_step)))
    )

    time = timestamp_micros(col("step") * step_micros)
    is_interpolated = time > col("first_time")
    fraction = clock.micros_between("last_time", time) / gap_micros
    interpolated_value = (
        col("last_value") + (col("next_value") - col("last_value")) * fraction
    )
    value = when(is_interpolated, interpolated_value).otherwise(col("first_value"))
    return grid.select(
        "sensor_id",
        time.alias("time"),
        value.alias(metric),
        is_interpolated.alias("interpolated"),
    )


def compute_rolling_stats(
    archive: DataFrame, metric: str, duration: timedelta = DAY
) -> DataFrame:
    """Compute each sensor's rolling count, mean and maximum over the `duration` ending at each reading.

    A sliding window frame would be re-aggregated for every row. Instead, time is split into periods of `duration`, so
    each window is a prefix of the reading's period plus a suffix of the previous one, both running aggregates. Every
    reading is replicated into the next period, where a backward running aggregate supplies the suffix.
    """
    value = col(metric)
    is_original = col("echo") == 0
    sort_keys = [clock.micros_into("event_time", duration), "event_time"]
    totals = (
        build_timelines(
            archive, [metric], is_finite(metric), sort_keys, growth=len(_PERIOD_OFFSETS)
        )
        .transform(
            lambda df: _replicate_to_next_period(df, duration), also_by=["period"]
        )
        .running(
            sums={"count": is_original.cast("int"), "sum": when(is_original, value)},
            maxima={"max": when(is_original, value)},
        )
        .running(
            sums={"older_count": col("echo"), "older_sum": when(~is_original, value)},
            maxima={"older_max": when(~is_original, value)},
            backward=True,
        )
    )
    count = col("count") + col("older_count")
    return totals.rows.filter(is_original).select(
        "sensor_id",
        "event_time",
        count.alias("value_count"),
        ((col("sum") + null_to_zero("older_sum")) / count).alias("mean"),
        greatest("max", "older_max").alias("max"),
    )


def compute_ewma(
    archive: DataFrame, metric: str, half_life: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute an exponentially weighted moving average of irregular readings, halving weights every `half_life`.

    The recurrence unrolls into a sum of each reading's contribution, decayed to the current row's time. Decaying to
    the end of a shared period instead makes the terms independent of the current row, so a running sum can be used.
    Periods keep the weights within the range of a double; each term is replicated into the next period, after which
    its weight is negligible.
    """
    period = _HALF_LIVES_PER_PERIOD * half_life

    def decay(elapsed_micros: Column) -> Column:
        return F.pow(0.5, elapsed_micros / clock.to_micros(half_life))

    contribution = (
        1 - null_to_zero(decay(clock.micros_between("previous_time", "event_time")))
    ) * col(metric)
    decay_to_period_end = decay(
        (col("period") + 1) * clock.to_micros(period) - unix_micros("event_time")
    )
    totals = (
        build_timelines(
            archive, [metric], is_finite(metric), growth=len(_PERIOD_OFFSETS)
        )
        .with_previous(previous_time="event_time")
        .transform(lambda df: _replicate_to_next_period(df, period), also_by=["period"])
        .running(sums={"total": contribution * decay_to_period_end})
    )
    smoothed = col("total") / decay_to_period_end
    return totals.rows.filter(col("echo") == 0).select(
        "sensor_id", "event_time", metric, smoothed.alias("smoothed")
    )


def _replicate_to_next_period(readings: DataFrame, period: timedelta) -> DataFrame:
    """Emit each reading twice: in its own `period` with `echo` 0, and in the next one with `echo` 1."""
    period_index = clock.bucket_index("event_time", period)
    return readings.select(
        "*",
        explode_labelled_rows(
            "echo",
            {offset: {"period": period_index + offset} for offset in _PERIOD_OFFSETS},
        ),
    )
