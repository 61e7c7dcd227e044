"""Estimate each sensor's baseline mean and standard deviation, removing outliers by iterative sigma clipping."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    pandas_udf,
    size,
    stddev_pop,
    when,
)

from airtally.analytics.anomalies import SPIKE_METRICS
from airtally.functions.shapes import aggregate_labelled_rows, alias_columns
from airtally.functions.values import finite
from airtally.models.learning import clip_to_bounds
from airtally.operators.readings import get_current_readings, drop_null_keys
from airtally.operators.skew import BusyKeys, join_lookup
from airtally.sources.scratch import materialize

_KEYS = ("sensor_id", "field")
_RESULT_COLUMNS = ("value_count", "kept_count", "baseline", "spread")
# Sums of squares can overflow for values above _HUGE, so if one is retained, all are scaled down by _HUGE_UNIT.
_HUGE, _HUGE_UNIT = 2.0**460, 2.0**560


@dataclass(frozen=True)
class ClippingConfig:
    """Each iteration permanently drops values more than `sigmas` standard deviations plus `margin` from the mean."""

    sigmas: float = 3.0
    margin: float = 1e-6
    most_passes: int = 20

    def reach(self, stddev: Column) -> Column:
        return self.sigmas * stddev + self.margin


DEFAULT_CLIPPING = ClippingConfig()


def compute_baselines(
    archive_df: DataFrame,
    fields: Sequence[str] = SPIKE_METRICS,
    config: ClippingConfig = DEFAULT_CLIPPING,
) -> DataFrame:
    """Return the value count and the inliers' count, mean and standard deviation for each sensor and field."""

    def select_metrics(versions_df: DataFrame) -> DataFrame:
        return get_current_readings(versions_df).select(
            "sensor_id", *(finite(field).alias(field) for field in fields)
        )

    valid_df = drop_null_keys(archive_df)
    return BusyKeys.of(valid_df, ["sensor_id"]).route(
        valid_df,
        quiet=lambda df: _clip_in_arrays(
            select_metrics(df.repartition("sensor_id")), fields, config
        ),
        busy=lambda df: _clip_iteratively(select_metrics(df), fields, config),
    )


def _clip_in_arrays(
    readings_df: DataFrame, fields: Sequence[str], config: ClippingConfig
) -> DataFrame:
    """Sigma-clip low-volume sensors, running all iterations on in-memory arrays after a single shuffle."""
    sigmas, margin, max_iterations = astuple(config)

    def compute_moments(inliers: np.ndarray) -> tuple[float, float]:
        scale = _HUGE_UNIT if np.abs(inliers).max() > _HUGE else 1.0
        return (inliers / scale).mean() * scale, (inliers / scale).std() * scale

    def sigma_clip(values: np.ndarray) -> tuple[int, int, float, float]:
        inliers = values
        for _ in range(max_iterations):
            mean, stddev = compute_moments(inliers)
            threshold = sigmas * stddev + margin
            is_inlier = (mean - threshold <= inliers) & (inliers <= mean + threshold)
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
        return len(values), len(inliers), *compute_moments(inliers)

    @pandas_udf("value_count bigint, kept_count bigint, baseline double, spread double")
    def sigma_clip_udf(arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, arrays), columns=_RESULT_COLUMNS)

    aggs = {field: {"values": collect_list(field)} for field in fields}
    return (
        aggregate_labelled_rows(readings_df, ["sensor_id"], "field", aggs)
        .where(size("values") > 0)
        .select(*_KEYS, sigma_clip_udf("values").alias("outcome"))
        .select(*_KEYS, "outcome.*")
    )


def _clip_iteratively(
    readings_df: DataFrame, fields: Sequence[str], config: ClippingConfig
) -> DataFrame:
    """Sigma-clip sensors of any volume. The inliers always form an interval, which each pass over the data narrows."""
    value = col("value")
    values_df = materialize(
        readings_df.unpivot(["sensor_id"], list(fields), "field", "value").dropna(),
        "values",
    )

    def compute_stats(df: DataFrame, inlier: Column) -> DataFrame:
        """Compute moments from the inliers only, so removed outliers contribute no rounding error."""
        needs_scaling = F.max(F.abs(inlier)) > _HUGE
        mean, stddev = (
            when(needs_scaling, agg_fn(inlier / _HUGE_UNIT) * _HUGE_UNIT).otherwise(
                agg_fn(inlier)
            )
            for agg_fn in (avg, stddev_pop)
        )
        aggs = dict(
            zip(_RESULT_COLUMNS, (count("*"), count(inlier), mean, stddev), strict=True)
        )
        agg_df = df.groupBy(*_KEYS).agg(
            *alias_columns(aggs | {"low": F.min(inlier), "high": F.max(inlier)})
        )
        # Clamp the mean: rounding can shift it away from identical values, and zero variance would then clip them all.
        clamped_mean = clip_to_bounds(col("baseline"), col("low"), col("high"))
        return materialize(agg_df.withColumn("baseline", clamped_mean), "clipping")

    stats_df = compute_stats(values_df, value)
    lower, upper = (
        col("baseline") + sign * config.reach(col("spread")) for sign in (-1, 1)
    )
    for _ in range(config.most_passes):
        if stats_df.where((col("low") < lower) | (col("high") > upper)).isEmpty():
            break
        bounds_df = stats_df.select(
            *_KEYS,
            greatest("low", lower).alias("low"),
            least("high", upper).alias("high"),
        )
        is_inlier = value.between(col("low"), col("high"))
        stats_df = compute_stats(
            join_lookup(values_df, bounds_df, _KEYS), when(is_inlier, value)
        )
    return stats_df.select(*_KEYS, *_RESULT_COLUMNS)
