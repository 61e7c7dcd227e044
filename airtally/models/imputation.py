"""Impute PM2.5 from PM10.

PM2.5 is a fraction of PM10, and their ratio is stable at a given site. The model estimates that ratio as a geometric
mean per sensor, shrunk towards the fleet-wide mean for sensors with little history.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from airtally.functions.values import finite, is_finite, null_to_zero
from airtally.models.learning import clip_to_bounds
from airtally.operators.readings import get_current_readings
from airtally.operators.skew import join_lookup
from airtally.sources.scratch import materialize

# Weight of the fleet-wide prior, as an equivalent number of a sensor's own readings.
PRIOR_READINGS = 100
_MIN_FINE_RATIO = 0.05


def fit_fine_ratios(readings: DataFrame) -> DataFrame:
    """Return the count and sum of log PM2.5/PM10 ratios per sensor, ignoring non-finite and non-positive values."""
    ratio = when((col("pm10") > 0) & (col("pm2_5") > 0), col("pm2_5") / col("pm10"))
    log_ratio = log(clip_to_bounds(ratio, _MIN_FINE_RATIO, 1.0))
    return (
        readings.filter(is_finite("pm2_5") & is_finite("pm10"))
        .groupBy("sensor_id")
        .agg(count(log_ratio).alias("examples"), F.sum(log_ratio).alias("log_sum"))
    )


def impute_fine_particulates(archive: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Estimate PM2.5 for each reading with a PM10 from `train_cutoff` onwards. Return no rows without training data."""
    readings = get_current_readings(archive)
    is_train = col("event_time") < train_cutoff
    ratio_stats = materialize(fit_fine_ratios(readings.filter(is_train)), "fine-shares")
    pooled_mean = null_to_zero(try_divide(F.sum("log_sum"), F.sum("examples")))
    sensor_count, fleet_log_ratio = ratio_stats.agg(count("*"), pooled_mean).first()

    scoring_df = readings.filter(~is_train & is_finite("pm10") & lit(sensor_count > 0))
    scoring_df = scoring_df.select(
        "sensor_id", "event_time", finite("pm2_5").alias("observed"), "pm10"
    )
    log_ratio = (null_to_zero("log_sum") + PRIOR_READINGS * fleet_log_ratio) / (
        null_to_zero("examples") + PRIOR_READINGS
    )
    estimate = exp(log_ratio) * greatest("pm10", lit(0.0))
    return (
        join_lookup(scoring_df, ratio_stats, ["sensor_id"], "left")
        .select("sensor_id", "event_time", "observed", estimate.alias("estimate"))
        .withColumn("filled", coalesce("observed", "estimate"))
    )
