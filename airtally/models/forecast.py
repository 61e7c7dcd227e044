"""Forecast a location's hourly mean temperature a few hours ahead.

The baseline forecast is the location's daily cycle plus the median deviation from it over the latest observed hours.
A ridge regression fitted on the residuals of all locations then corrects the baseline.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    explode,
    isnotnull,
    lit,
    percentile,
    sin,
    struct,
    when,
)

from airtally.functions.clock import EPOCH, HOUR, day_angle, shift_time, floor_to_period
from airtally.functions.shapes import choose_by_label, union_all
from airtally.functions.values import has_known_location, is_finite
from airtally.models.daily_wave import fit_daily_cycles, evaluate_daily_cycle
from airtally.models.learning import (
    clip_to_bounds,
    feature_vector,
    epoch_hour,
    hour_start,
    hour_range_window,
    linear_score,
)
from airtally.operators.readings import get_current_readings
from airtally.sources.scratch import materialize

_RECENT_HOURS = 5
_STALE_HOURS = 24
# In degrees. Larger residuals are clipped because they indicate a bad reading rather than real weather.
_MAX_RESIDUAL = 3.0


def backtest_temperature_forecast(
    archive: DataFrame, train_cutoff: datetime, hours_ahead: int = 3
) -> DataFrame:
    """Backtest from `train_cutoff` onwards, returning each hour's `actual` mean, last known (`naive`) and `forecast`."""
    forecasts = _compute_forecasts(
        _compute_hourly_means(archive), train_cutoff, [hours_ahead]
    )
    return forecasts.filter("is_up_to_date").select(
        "location", "hour_start", "actual", "naive", "forecast"
    )


def forecast_upcoming_temperatures(
    archive: DataFrame, now: datetime, hours_ahead: int = 3
) -> DataFrame:
    """Return the `forecast` for `hours_ahead` hours starting with the current one, trained on all completed hours.

    Every location with a temperature in the last day is forecast over the full horizon from its latest observed hours.
    """
    current_hour = floor_to_period(HOUR, now)
    leads = range(1, hours_ahead + 1)
    last_complete_hour = (current_hour - EPOCH) // HOUR - 1
    history = _compute_hourly_means(archive.filter(col("event_time") < current_hour))
    active_locations = (
        history.filter(col("hour") > last_complete_hour - _STALE_HOURS)
        .select("location")
        .distinct()
    )
    target_hours = active_locations.withColumn(
        "hour", explode(lit([last_complete_hour + lead for lead in leads]))
    )
    forecasts = _compute_forecasts(
        union_all(history, target_hours), current_hour, leads
    )
    return forecasts.filter(col("hour") - col("lead") == last_complete_hour).select(
        "location", "hour_start", "forecast"
    )


def _compute_hourly_means(archive: DataFrame) -> DataFrame:
    valid_readings = get_current_readings(archive).filter(
        is_finite("temperature") & has_known_location()
    )
    means = valid_readings.groupBy("location", epoch_hour()).agg(
        avg("temperature").alias("actual")
    )
    return materialize(means, "hourly-temperatures")


def _compute_forecasts(
    means: DataFrame, train_cutoff: datetime, leads: Sequence[int]
) -> DataFrame:
    """Compute a `forecast` for each hour from `train_cutoff` onwards at each lead time in `leads` (in hours)."""
    hourly_df = means.withColumn("hour_start", hour_start())
    is_train = shift_time("hour_start", HOUR) <= train_cutoff
    cycles = fit_daily_cycles(
        _apply_median_filter(hourly_df.filter(is_train)),
        "location",
        "hour_start",
        "actual",
    )
    baselines = (
        _compute_baseline_forecasts(hourly_df.join(cycles, "location", "left"), lead)
        for lead in leads
    )
    examples = materialize(union_all(*baselines), "forecast-examples")
    train_df = examples.filter(is_train & col("is_up_to_date"))
    correction = choose_by_label(
        "lead",
        {
            lead: _fit_residual_model(train_df.filter(col("lead") == lead))
            for lead in leads
        },
    )
    return examples.filter(col("hour_start") >= train_cutoff).withColumn(
        "forecast", col("guess") + correction
    )


def _fit_residual_model(examples: DataFrame) -> Column:
    if examples.isEmpty():
        return lit(0.0)
    features = _build_features()
    train_df = examples.select(
        feature_vector(features).alias("features"),
        _baseline_residual(col("actual")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
    return linear_score(features, model.coefficients, model.intercept)


def _apply_median_filter(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn(
        "actual", percentile("actual", 0.5).over(hour_range_window(["location"], -1, 1))
    )


def _compute_baseline_forecasts(hourly_df: DataFrame, lead: int) -> DataFrame:
    """Compute the baseline forecast (`guess`). Every window ends `lead` hours before its row to prevent data leakage.

    A row `is_up_to_date` if the window's last hour has a mean; otherwise the baseline uses the latest earlier data.
    """
    recent_window, lookback_window = (
        hour_range_window(["location"], 1 - lead - size, -lead)
        for size in (_RECENT_HOURS, _STALE_HOURS)
    )
    seasonal = evaluate_daily_cycle(col("hour_start"))
    deviation = col("actual") - seasonal
    observation = when(
        isnotnull("actual"),
        struct("hour_start", "actual", deviation.alias("departure")),
    )
    lagged_df = hourly_df.withColumn("newest", F.max(observation).over(lookback_window))
    lagged_df = lagged_df.withColumn(
        "departure",
        coalesce(percentile(deviation, 0.5).over(recent_window), "newest.departure"),
    )
    return lagged_df.filter(isnotnull("newest")).select(
        "location",
        "hour",
        "hour_start",
        "actual",
        "departure",
        lit(lead).alias("lead"),
        col("newest.actual").alias("naive"),
        (col("newest.hour_start") == shift_time("hour_start", -lead * HOUR)).alias(
            "is_up_to_date"
        ),
        coalesce(seasonal + col("departure"), "newest.actual").alias("guess"),
        (seasonal - evaluate_daily_cycle(col("newest.hour_start"))).alias(
            "usual_change"
        ),
    )


def _baseline_residual(value: Column) -> Column:
    """Return the clipped baseline residual. Bounds are wider without a fitted cycle, as larger errors are expected."""
    residual = value - col("guess")
    has_no_cycle = col("usual_change").isNull()
    return when(
        has_no_cycle, clip_to_bounds(residual, -3 * _MAX_RESIDUAL, 3 * _MAX_RESIDUAL)
    ).otherwise(clip_to_bounds(residual, -_MAX_RESIDUAL, _MAX_RESIDUAL))


def _build_features() -> list[Column | str]:
    """Build the residual model's features. The sin and cos terms fit a shared cycle for locations without their own."""
    angle = when(col("usual_change").isNull(), day_angle("hour_start"))
    deviation = clip_to_bounds(col("departure"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    return [
        deviation,
        "usual_change",
        _baseline_residual(col("naive") + col("usual_change")),
        sin(angle),
        cos(angle),
    ]
