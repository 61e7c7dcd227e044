"""Predict from a sensor's history whether it will report an anomaly in the next hour."""

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    lit,
    log,
    max_by,
    sin,
)

from airtally.functions.clock import HOUR, Span, day_angle, shift_time, floor_to_period
from airtally.functions.rules import DEFAULT_RULES, Rules, anomaly_flag
from airtally.functions.shapes import alias_columns, union_all
from airtally.functions.values import finite
from airtally.models.learning import (
    clip_to_bounds,
    feature_vector,
    epoch_hour,
    hour_start,
    hour_range_window,
    linear_score,
)
from airtally.operators.readings import get_current_readings, drop_null_keys
from airtally.sources.frames import held
from airtally.sources.scratch import materialize


def backtest_anomaly_risk(
    archive: DataFrame, train_cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the anomaly `probability` for each sensor and hour from `train_cutoff` onwards.

    `actual` and `previous` indicate whether that hour and the preceding hour contained an anomaly.
    """
    return _predict_risk(_aggregate_sensor_hours(archive, rules), train_cutoff)


def predict_current_risk(
    archive: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the current hour's anomaly `probability` for each sensor that reported in the previous hour."""
    current_hour = floor_to_period(HOUR, now)
    recent_readings = drop_null_keys(archive).filter(
        Span.trailing(current_hour, HOUR).holds("event_time")
    )
    target_hours = recent_readings.select(
        "sensor_id", (epoch_hour() + 1).alias("hour")
    ).distinct()
    history = _aggregate_sensor_hours(
        archive.filter(col("event_time") < current_hour), rules
    )
    return _predict_risk(union_all(history, target_hours), current_hour).drop("actual")


def _aggregate_sensor_hours(archive: DataFrame, rules: Rules) -> DataFrame:
    return (
        get_current_readings(archive)
        .withColumns({"flag": anomaly_flag(rules), "margin": _threshold_margin(rules)})
        .groupBy("sensor_id", epoch_hour())
        .agg(
            F.max("flag").alias("actual"),
            avg("flag").alias("anomalous_share"),
            count("*").alias("readings"),
            avg("margin").alias("mean_margin"),
            max_by("margin", "event_time").alias("last_margin"),
        )
    )


def _predict_risk(hourly_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    features = _build_features()
    features_df = hourly_df.select(
        "sensor_id",
        hour_start().alias("hour_start"),
        "actual",
        *alias_columns(features)
    )
    examples = materialize(
        features_df.filter(col("previous").isNotNull()), "sensor-hours"
    )
    probability = _fit_logistic_regression(
        examples.filter(shift_time("hour_start", HOUR) <= train_cutoff), list(features)
    )
    scoring_df = examples.filter(col("hour_start") >= train_cutoff)
    return scoring_df.select(
        "sensor_id",
        "hour_start",
        "actual",
        "previous",
        probability.alias("probability"),
    )


def _fit_logistic_regression(examples: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Iteratively reweighted least squares (IRLS) converges in a few passes, whereas gradient methods need dozens.
    """
    if examples.isEmpty():
        return col("previous").cast("double")
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="actual", regParam=0.001, tol=0.01
    )
    with held(
        examples.select("actual", feature_vector(features).alias("features"))
    ) as train_df:
        model = estimator.fit(train_df)
    return 1 / (1 + exp(-linear_score(features, model.coefficients, model.intercept)))


def _threshold_margin(rules: Rules) -> Column:
    """Return a reading's largest relative margin over the rule thresholds: -1 is well within limits, 0 is at a limit."""
    margins = [
        (finite(rule.metric) - rule.bound)
        * (1 if rule.upper else -1)
        / max(abs(rule.bound), 1)
        for rule in rules
    ]
    return clip_to_bounds(array_max(array(*margins)), -1.0, 0.25)


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Every window ends before the row's own hour to prevent target leakage."""

    def lookback_window(start: int, end: int = -1) -> WindowSpec:
        return hour_range_window(["sensor_id"], start, end)

    recent_margin = avg("mean_margin").over(lookback_window(-3))
    margin_yesterday = avg("mean_margin").over(lookback_window(-24, -24))
    return {
        "previous": F.max("actual").over(lookback_window(-1)),
        "previous_share": F.max("anomalous_share").over(lookback_window(-1)),
        "previous_margin": coalesce(
            F.max("last_margin").over(lookback_window(-1)), recent_margin, lit(-0.5)
        ),
        "recent_margin": coalesce(recent_margin, lit(-0.5)),
        "margin_yesterday": coalesce(margin_yesterday, recent_margin, lit(-0.5)),
        "rise_yesterday": margin_yesterday
        - avg("mean_margin").over(lookback_window(-25, -25)),
        "usual_rate": avg("actual").over(lookback_window(Window.unboundedPreceding)),
        "pace": log(F.max("readings").over(lookback_window(-1))),
        "day_sin": sin(day_angle(hour_start())),
        "day_cos": cos(day_angle(hour_start())),
    }
