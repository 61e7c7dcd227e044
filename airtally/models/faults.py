"""Classify stuck, offset and noisy temperature sensors, using technicians' inspection verdicts as labels."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, lit, median, when

from airtally.analytics.quality import find_skewed_locations
from airtally.functions.clock import utc_day
from airtally.functions.shapes import choose_by_label
from airtally.functions.values import has_known_location, is_finite
from airtally.models.learning import (
    SEED,
    feature_vector,
    epoch_hour,
    hour_start,
    order_deterministically,
)
from airtally.operators.medians import with_group_medians
from airtally.operators.readings import get_current_readings
from airtally.sources.scratch import materialize

HEALTHY = "ok"
FAULT_LABELS = (HEALTHY, "stuck", "offset", "noisy")
FAULT_FEATURES = ("hourly_change", "roughness", "peer_gap", "peers", "own_gap")


def extract_fault_features(archive: DataFrame) -> DataFrame:
    """Compute fault features per sensor and day. Medians of hourly means make them robust to spikes and sampling rate.

    A stuck sensor has zero `hourly_change` and a noisy one has high `roughness`. An offset sensor deviates from its
    location's median (`peer_gap`, only reliable if it has `peers`) and from its own median across days (`own_gap`).
    """
    hourly_df = (
        get_current_readings(archive)
        .filter(is_finite("temperature"))
        .groupBy("sensor_id", "location", epoch_hour())
        .agg(avg("temperature").alias("mean"))
    )
    mean = col("mean")
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour", "location")
    prev_mean = lag(mean).over(sensor_window)
    next_mean = lead(mean).over(sensor_window)
    peer_count = when(has_known_location(), col("mean_count") - 1).otherwise(0)
    daily_df = (
        with_group_medians(
            hourly_df, ["hour", "location"], ["mean"], find_skewed_locations(archive)
        )
        .withColumns(
            {
                "change": F.abs(mean - prev_mean),
                "bend": F.abs(prev_mean - 2 * mean + next_mean),
            }
        )
        .groupBy("sensor_id", utc_day(hour_start()).alias("day"))
        .agg(
            median("change").alias("hourly_change"),
            median("bend").alias("roughness"),
            F.abs(median(when(peer_count > 0, mean - col("mean_median")))).alias(
                "peer_gap"
            ),
            avg(peer_count).alias("peers"),
            median(mean).alias("level"),
        )
    )
    own_gap = F.abs(
        col("level") - median("level").over(Window.partitionBy("sensor_id"))
    )
    return daily_df.withColumn("own_gap", own_gap).select(
        "sensor_id", "day", *(F.round(name, 6).alias(name) for name in FAULT_FEATURES)
    )


def classify_faults(
    archive: DataFrame, inspections: DataFrame, train_cutoff: date
) -> DataFrame:
    """Return inspections from `train_cutoff` onwards with a verdict `predicted` by a random forest fit on earlier ones."""
    daily_features = extract_fault_features(archive).withColumnRenamed(
        "day", "inspected_on"
    )
    examples = inspections.filter(col("sensor_id").isNotNull()).join(
        daily_features, ["sensor_id", "inspected_on"], "left"
    )
    examples = materialize(examples, "inspected-days").withColumn(
        "features", feature_vector(FAULT_FEATURES, missing=-1.0)
    )
    has_readings = col("own_gap").isNotNull()
    train_df = examples.filter(
        (col("inspected_on") < train_cutoff)
        & col("verdict").isin(*FAULT_LABELS)
        & has_readings
    )
    scoring_df = examples.filter(col("inspected_on") >= train_cutoff)

    class_counts = dict(train_df.groupBy("verdict").count().collect())
    if len(class_counts) < 2:
        predicted = lit(next(iter(class_counts), HEALTHY))
    else:
        scoring_df, predicted = _fit_predict(train_df, class_counts, scoring_df)
    predicted = when(has_readings, predicted).otherwise(HEALTHY)
    return scoring_df.select(
        "inspection_id",
        "sensor_id",
        "inspected_on",
        "verdict",
        predicted.alias("predicted"),
    )


def _fit_predict(
    train_df: DataFrame, class_counts: dict[str, int], scoring_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Fit a random forest and score `scoring_df`. Class weights are balanced because faults are rare."""
    classes = [verdict for verdict in FAULT_LABELS if verdict in class_counts]
    examples = order_deterministically(train_df, "inspection_id").withColumns(
        {
            "label": choose_by_label(
                "verdict",
                {verdict: lit(index) for index, verdict in enumerate(classes)},
            ),
            "weight": choose_by_label(
                "verdict",
                {
                    verdict: lit(max(class_counts.values()) / class_counts[verdict])
                    for verdict in classes
                },
            ),
        }
    )
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=2, weightCol="weight", seed=SEED
    )
    return (
        estimator.fit(examples).transform(scoring_df),
        lit(classes)[col("prediction").cast("int")],
    )
