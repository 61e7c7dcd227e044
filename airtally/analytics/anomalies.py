"""Anomaly analytics: rule violations, anomaly episodes, and spikes that fixed thresholds can miss."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, count_if, lit, when

from airtally.functions.rules import (
    DEFAULT_RULES,
    Rule,
    Rules,
    anomaly_flag,
    violated_rule_names,
    is_anomalous,
)
from airtally.functions.shapes import (
    aggregate_labelled_rows,
    aggregate_rows,
    any_of,
    alias_columns,
    explode_labelled_rows,
)
from airtally.functions.values import array_median, finite, flag_to_int
from airtally.operators.readings import get_current_readings
from airtally.operators.timelines import build_timelines
from airtally.operators.versions import deduplicate_by_key

SPIKE_METRICS = ("temperature", "pm2_5", "pm10")
THRESHOLD_PERCENTS = (80, 90, 100, 110, 125)


def evaluate_rules(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each reading's anomaly status, the flag in its stored form, and the names of the violated rules."""
    return deduplicate_by_key(
        archive.filter(col("sensor_id").isNotNull()), ["reading_id"]
    ).select(
        "reading_id",
        "sensor_id",
        is_anomalous(rules).alias("is_anomaly"),
        anomaly_flag(rules).alias("stored_flag"),
        violated_rule_names(rules).alias("breaches"),
    )


def summarize_rule_violations(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tested readings, violations, single-rule violations and affected sensors per location and rule."""
    violated_rule_count = sum(flag_to_int(rule.is_broken()) for rule in rules)
    count_aggs = {
        rule.name: {
            "tested_count": count(rule.metric),
            "breach_count": count_if(rule.is_broken()),
            "sole_count": count_if(rule.is_broken() & (col("broken_rules") == 1)),
        }
        for rule in rules
    }
    readings = get_current_readings(archive).withColumn(
        "broken_rules", violated_rule_count
    )
    return (
        aggregate_labelled_rows(readings, ["location", "sensor_id"], "rule", count_aggs)
        .groupBy("location", "rule")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tested_count", "breach_count", "sole_count")
            ),
            count_if(col("breach_count") > 0).alias("sensor_count"),
        )
    )


def compute_threshold_sensitivity(
    archive: DataFrame,
    rules: Rules = DEFAULT_RULES,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the readings and sensors each rule would flag with its threshold scaled to each of `percents`."""

    def build_scenario(rule: Rule, percent: int) -> dict[str, Column]:
        scaled_rule = replace(rule, bound=rule.bound * percent / 100)
        labels = {
            "rule": lit(rule.name),
            "percent": lit(percent),
            "bound": lit(scaled_rule.bound),
        }
        return labels | {"breaches": count_if(scaled_rule.is_broken())}

    scenarios = [
        build_scenario(rule, percent) for rule in rules for percent in percents
    ]
    return (
        aggregate_rows(get_current_readings(archive), ["sensor_id"], scenarios)
        .groupBy("rule", "percent", "bound")
        .agg(
            F.sum("breaches").alias("breach_count"),
            count_if(col("breaches") > 0).alias("sensor_count"),
        )
    )


def find_anomaly_episodes(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each sensor's runs of consecutive anomalous readings. A normal reading ends a run; a time gap does not.

    Anomalous readings are grouped into episodes by the timestamp of the next normal reading.
    """
    is_normal = col("flag") == 0
    readings = build_timelines(
        archive, [anomaly_flag(rules).alias("flag"), finite("aqi").alias("aqi")]
    ).running(
        nearest={"recovered_at": when(is_normal, col("event_time"))}, backward=True
    )
    episode_aggs = {
        "start_time": F.min("event_time"),
        "end_time": F.max("event_time"),
        "reading_count": count("*"),
        "peak_aqi": F.max("aqi"),
    }
    episodes = (
        readings.rows.filter(~is_normal)
        .groupBy("sensor_id", "recovered_at")
        .agg(*alias_columns(episode_aggs))
    )
    return episodes.select("sensor_id", *episode_aggs, "recovered_at")


def detect_spikes(
    archive: DataFrame,
    fields: Sequence[str] = SPIKE_METRICS,
    lookback: int = 5,
    factor: float = 2.0,
    min_baseline: float = 5.0,
) -> DataFrame:
    """Find values above `factor` times the median of the previous `lookback` values.

    Baselines below `min_baseline` are ignored because ratios are unreliable near zero.
    """
    readings = (
        build_timelines(archive, [finite(field).alias(field) for field in fields])
        .with_history(fields, lookback)
        .rows
    )
    lagged = {
        field: array(*(f"{field}_{lag}" for lag in range(1, lookback + 1)))
        for field in fields
    }
    # The median is at least the minimum, so this cheap pre-filter skips the explode and sort for most readings.
    candidates = readings.filter(
        any_of(col(field) > factor * array_min(lagged[field]) for field in fields)
    )
    columns_by_field = {
        field: {
            "value": col(field),
            "baseline": when(values[lookback - 1].isNotNull(), array_median(values)),
        }
        for field, values in lagged.items()
    }
    return (
        candidates.select(
            "sensor_id", "event_time", explode_labelled_rows("field", columns_by_field)
        )
        .filter(
            (col("baseline") >= min_baseline)
            & (col("value") > factor * col("baseline"))
        )
        .select("sensor_id", "field", "event_time", "value", "baseline")
    )
