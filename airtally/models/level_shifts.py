"""Detect persistent level shifts in a sensor's readings, such as after damage, recalibration or relocation.

Each hour is differenced against the same hour of the previous day to remove the daily cycle, and the location's median
change is subtracted to remove weather effects. A persistent shift then appears as a full day of similar changes,
unlike a spike or a fault lasting a few hours.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    lit,
    max_by,
    size,
    struct,
    when,
)

from airtally.analytics.quality import find_skewed_locations
from airtally.functions.shapes import choose_by_label, explode_labelled_rows
from airtally.functions.values import array_median, finite, has_known_location
from airtally.models.learning import (
    clip_to_bounds,
    epoch_hour,
    hour_start,
    hour_range_window,
)
from airtally.operators.medians import with_group_medians
from airtally.operators.readings import get_current_readings

MIN_SHIFTS = {
    "temperature": 4.0,
    "humidity": 12.0,
    "co2_ppm": 250.0,
    "pm2_5": 25.0,
    "pm10": 40.0,
}

_SERIES_KEYS = ("sensor_id", "field")
_HOURS_PER_DAY = 24
_MIN_HOURS = 12
_MIN_PEERS = 3


def detect_level_shifts(
    archive: DataFrame, min_shifts: Mapping[str, float] = MIN_SHIFTS
) -> DataFrame:
    """Return one row per shift: its first hour, the median levels a day before and after, and the weather-adjusted `shift`.

    `weather_removed` is false if the sensor had too few peers, in which case weather can cause a false positive.
    """
    next_day_window = hour_range_window(_SERIES_KEYS, 0, _HOURS_PER_DAY - 1)
    prev_day_window = hour_range_window(_SERIES_KEYS, -_HOURS_PER_DAY, -1)
    min_shift = choose_by_label(
        "field", {field: lit(threshold) for field, threshold in min_shifts.items()}
    )
    # Clip each hour's contribution to [-1, 1] so that the sum over the next day peaks at the first shifted hour.
    scaled_change = clip_to_bounds(col("change") / min_shift, -1.0, 1.0)
    sort_key = struct(F.abs("votes"), col("hour"))
    scored_df = _find_candidate_series(
        _compute_daily_changes(archive, list(min_shifts)), min_shifts
    ).withColumns(
        {
            "votes": F.round(
                F.sum(scaled_change * F.abs(scaled_change)).over(next_day_window), 6
            ),
            "changes": collect_list("change").over(next_day_window),
            "before": collect_list("level").over(prev_day_window),
            "after": collect_list("level").over(next_day_window),
        }
    )
    peaks = scored_df.withColumn(
        "is_peak",
        sort_key
        == F.max(sort_key).over(
            hour_range_window(_SERIES_KEYS, 1 - _HOURS_PER_DAY, _HOURS_PER_DAY - 1)
        ),
    )
    is_persistent = (size("changes") >= _MIN_HOURS) & (
        F.abs("votes") >= 0.75 * size("changes")
    )
    return (
        peaks.filter(col("is_peak") & is_persistent)
        .select(
            *_SERIES_KEYS,
            hour_start().alias("shift_time"),
            array_median("before").alias("level_before"),
            array_median("after").alias("level_after"),
            array_median("changes").alias("shift"),
            "weather_removed",
        )
        .filter(F.abs("shift") >= min_shift)
    )


def _compute_daily_changes(archive: DataFrame, fields: list[str]) -> DataFrame:
    """Compute each sensor's hourly means, their day-over-day `<field>_change`, and the location's median change."""
    day_lag_window = hour_range_window(["sensor_id"], -_HOURS_PER_DAY, -_HOURS_PER_DAY)
    changes = {
        f"{field}_change": col(field) - F.max(field).over(day_lag_window)
        for field in fields
    }
    hourly_df = (
        get_current_readings(archive)
        .groupBy(epoch_hour(), "sensor_id")
        .agg(
            max_by("location", "event_time").alias("location"),
            *(avg(finite(f)).alias(f) for f in fields),
        )
        .withColumns(changes)
    )
    return with_group_medians(
        hourly_df, ["hour", "location"], list(changes), find_skewed_locations(archive)
    )


def _find_candidate_series(
    hourly_df: DataFrame, min_shifts: Mapping[str, float]
) -> DataFrame:
    """Return the `level` and weather-adjusted `change` per hour and `field` for series that may contain a shift.

    At least half of a shift's hours are large changes. Few series have that many, so few need the sliding windows.
    """
    series = {}
    for field, min_shift in min_shifts.items():
        has_peers = has_known_location() & (col(f"{field}_change_count") >= _MIN_PEERS)
        change = col(f"{field}_change") - when(
            has_peers, col(f"{field}_change_median")
        ).otherwise(0.0)
        large_change_count = count_if(F.abs(change) >= min_shift).over(
            Window.partitionBy("sensor_id")
        )
        hourly_df = hourly_df.withColumn(
            f"{field}_is_suspect", large_change_count >= _MIN_HOURS // 2
        )
        series[field] = {
            "level": col(field),
            "change": change,
            "weather_removed": has_peers,
            "is_suspect": col(f"{field}_is_suspect"),
        }
    return hourly_df.select(
        "sensor_id", "hour", explode_labelled_rows("field", series)
    ).filter("is_suspect")
