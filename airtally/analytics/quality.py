"""Data quality checks: missing and out-of-range values, AQI mismatches, and stuck or miscalibrated sensors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from airtally.functions.clock import HOUR, bucket_start, utc_day
from airtally.functions.shapes import (
    aggregate_labelled_rows,
    any_of,
    explode_labelled_rows,
)
from airtally.functions.values import (
    WIRE_LIMITS,
    aqi_from_pm25,
    finite,
    has_known_location,
    is_finite,
)
from airtally.operators.medians import with_group_medians
from airtally.operators.readings import get_current_readings, fill_missing_location
from airtally.operators.skew import BusyKeys
from airtally.operators.timelines import build_timelines
from airtally.schemas import MEASURED_METRICS


def profile_metrics(archive: DataFrame) -> DataFrame:
    """Count null and invalid values per sensor and metric, and compute the mean with and without zero-filled nulls."""
    profile_aggs = {
        metric: {
            "reading_count": count("*"),
            "null_count": count_if(col(metric).isNull()),
            "nonfinite_count": count_if(~is_finite(metric)),
            "out_of_range_count": count_if(
                ~finite(metric).between(limits.low, limits.high)
            ),
            "true_mean": avg(finite(metric)),
            "zero_filled_mean": avg(
                when(col(metric).isNull(), 0.0).otherwise(finite(metric))
            ),
        }
        for metric, limits in WIRE_LIMITS.items()
    }
    return aggregate_labelled_rows(
        get_current_readings(archive), ["sensor_id"], "field", profile_aggs
    )


def find_aqi_mismatches(archive: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find readings whose AQI is `missing` or `differs` from the AQI derived from their PM2.5 value."""
    mismatch_type = when(finite("aqi").isNull(), "missing").when(
        F.abs(col("aqi") - col("expected_aqi")) > tolerance, "differs"
    )
    return (
        get_current_readings(archive)
        .filter(is_finite("pm2_5"))
        .select(
            "sensor_id",
            "event_time",
            "pm2_5",
            "aqi",
            aqi_from_pm25(col("pm2_5")).alias("expected_aqi"),
        )
        .withColumn("problem", mismatch_type)
        .filter(col("problem").isNotNull())
    )


def detect_flatlines(
    archive: DataFrame,
    fields: Sequence[str] = MEASURED_METRICS,
    min_run_length: int = 6,
) -> DataFrame:
    """Find runs of at least `min_run_length` identical values. Missing values and time gaps do not break a run.

    A single pass over the wide rows finds values equal to their predecessor, and only those are unpivoted by field.
    Within a run, the running counts of values and repeats increase together, so their difference identifies the run
    (gaps and islands).
    """
    if min_run_length < 2:
        raise ValueError("a run has at least two values")
    non_null_flags = {
        f"{field}_place": col(field).isNotNull().cast("int") for field in fields
    }
    times = {
        f"{field}_since": when(col(field).isNotNull(), col("event_time"))
        for field in fields
    }
    values = {f"{field}_before": col(field) for field in fields}

    def unpivot_repeated_values(readings: DataFrame) -> DataFrame:
        columns_by_field = {
            field: {"value": col(field)}
            | {
                suffix: col(f"{field}_{suffix}")
                for suffix in ("place", "since", "before")
            }
            for field in fields
        }
        candidates = readings.filter(
            any_of(
                cols["value"] == cols["before"] for cols in columns_by_field.values()
            )
        )
        return candidates.select(
            "*", explode_labelled_rows("field", columns_by_field)
        ).filter(col("value") == col("before"))

    repeats = (
        build_timelines(archive, [finite(field).alias(field) for field in fields])
        .running(sums=non_null_flags, maxima=times, nearest=values, with_own_row=False)
        .transform(unpivot_repeated_values, also_by=["field"])
        .running(sums={"repeats": lit(1)})
    )
    return (
        repeats.rows.groupBy(
            "sensor_id", "field", "value", col("place") - col("repeats")
        )
        .agg(
            F.min("since").alias("start_time"),
            F.max("event_time").alias("end_time"),
            (count("*") + 1).alias("value_count"),
        )
        .filter(col("value_count") >= min_run_length)
        .select("sensor_id", "field", "start_time", "end_time", "value", "value_count")
    )


def find_skewed_locations(archive: DataFrame) -> BusyKeys:
    """Find the locations with too many sensors to compare in a single task."""
    return BusyKeys.of(
        fill_missing_location(archive).select("location", "sensor_id").distinct(),
        ["location"],
    )


def compare_to_peers(
    archive: DataFrame, metric: str = "temperature", min_peers: int = 3
) -> DataFrame:
    """Summarize, per day, how far each sensor's hourly means deviate from the median across its location's sensors."""
    hourly_means = (
        get_current_readings(archive)
        .filter(is_finite(metric) & has_known_location())
        .groupBy(
            "sensor_id", "location", bucket_start("event_time", HOUR).alias("hour")
        )
        .agg(avg(metric).alias("mean"))
    )
    deviation = col("mean") - col("mean_median")
    return (
        with_group_medians(
            hourly_means, ["hour", "location"], ["mean"], find_skewed_locations(archive)
        )
        .filter(col("mean_count") >= min_peers)
        .groupBy("sensor_id", "location", utc_day("hour").alias("day"))
        .agg(
            count("*").alias("hour_count"),
            avg(deviation).alias("mean_deviation"),
            F.max(F.abs(deviation)).alias("max_abs_deviation"),
        )
    )
