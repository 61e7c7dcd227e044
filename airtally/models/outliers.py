"""Detect multivariate outliers within each location using the squared Mahalanobis distance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    covar_samp,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

from airtally.functions.shapes import any_of
from airtally.functions.values import is_finite
from airtally.operators.readings import get_current_readings
from airtally.operators.skew import join_lookup
from airtally.schemas import MEASURED_METRICS
from airtally.sources.scratch import materialize

MIN_READINGS = 30
MIN_DETERMINANT = 1e-6


def score_outliers(
    archive: DataFrame,
    metrics: Sequence[str] = MEASURED_METRICS,
    threshold: float = 25.0,
) -> DataFrame:
    """Compute an outlier `score` for every complete reading from a location whose distribution can be fitted."""
    complete_df = get_current_readings(archive).filter(
        ~any_of(~is_finite(metric) for metric in metrics)
    )
    complete_df = materialize(
        complete_df.select("sensor_id", "event_time", "location", *metrics),
        "complete-readings",
    )
    scoring_df = join_lookup(
        complete_df, fit_location_distributions(complete_df, metrics), ["location"]
    )
    # Whiten the standardised metrics by forward substitution, making them uncorrelated with unit variance.
    for i, metric in enumerate(metrics):
        standardised = (col(metric) - col(f"mean_{i}")) / col(f"spread_{i}")
        explained = sum(_cholesky_entry(i, j) * col(f"white_{j}") for j in range(i))
        scoring_df = scoring_df.withColumn(
            f"white_{i}", (standardised - explained) / _cholesky_entry(i, i)
        )
    score = sum(col(f"white_{i}") * col(f"white_{i}") for i in range(len(metrics)))
    scores = scoring_df.select(
        "sensor_id", "event_time", "location", score.alias("score")
    )
    return scores.withColumn("is_outlier", col("score") > threshold)


def fit_location_distributions(
    readings: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute each location's metric means, standard deviations and the Cholesky factor of the correlation matrix.

    Locations with too few readings, a constant metric or collinear metrics are excluded.
    """
    num_metrics = len(metrics)
    stats_df = readings.groupBy("location").agg(
        count("*").alias("readings"),
        array_min(array(*(F.min(metric) < F.max(metric) for metric in metrics))).alias(
            "all_vary"
        ),
        *(avg(metric).alias(f"mean_{i}") for i, metric in enumerate(metrics)),
        *(stddev_samp(metric).alias(f"spread_{i}") for i, metric in enumerate(metrics)),
        *(
            covar_samp(metrics[i], metrics[j]).alias(f"factor_{i}_{j}")
            for i in range(num_metrics)
            for j in range(i)
        ),
    )
    for j in range(num_metrics):
        pivot = lit(1.0) - sum(
            _cholesky_entry(j, k) * _cholesky_entry(j, k) for k in range(j)
        )
        stats_df = stats_df.withColumn(
            f"factor_{j}_{j}", sqrt(greatest(pivot, lit(0.0)))
        )
        for i in range(j + 1, num_metrics):
            correlation = try_divide(
                _cholesky_entry(i, j), col(f"spread_{i}") * col(f"spread_{j}")
            )
            residual = correlation - sum(
                _cholesky_entry(i, k) * _cholesky_entry(j, k) for k in range(j)
            )
            stats_df = stats_df.withColumn(
                f"factor_{i}_{j}", try_divide(residual, _cholesky_entry(j, j))
            )
    determinant = math.prod(_cholesky_entry(i, i) for i in range(num_metrics)) ** 2
    is_valid_fit = (
        (col("readings") >= MIN_READINGS)
        & col("all_vary")
        & (determinant > MIN_DETERMINANT)
    )
    # Filtering before the write would inline the whole factorisation into one huge expression.
    return (
        materialize(stats_df, "mixes").filter(is_valid_fit).drop("readings", "all_vary")
    )


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"factor_{row}_{column}")
