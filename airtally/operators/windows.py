"""Statistics per location over sliding event-time windows, for batch and streaming input."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    timestamp_micros,
    window,
)

from airtally.functions.clock import (
    Span,
    bucket_index,
    floor_div,
    format_interval,
    to_micros,
    shift_time,
)
from airtally.functions.rules import DEFAULT_RULES, Rules, is_anomalous
from airtally.functions.shapes import alias_columns
from airtally.functions.values import null_to_zero
from airtally.operators.readings import drop_null_keys, fill_missing_location
from airtally.operators.skew import estimate_task_count
from airtally.operators.versions import deduplicate_by_key

_AVERAGED_METRICS = ("temperature", "humidity", "co2_ppm", "aqi")
WINDOW_VALUE_COLUMNS = (
    *(f"avg_{metric}" for metric in _AVERAGED_METRICS),
    "max_temperature",
    "min_temperature",
)
WINDOW_COUNT_COLUMNS = ("anomaly_count", "reading_count")

_WINDOW_SIZES_PER_CHUNK = 10


@dataclass(frozen=True)
class WindowConfig:
    """Window size, slide interval and streaming watermark delay."""

    size: timedelta = timedelta(minutes=1)
    slide: timedelta = timedelta(seconds=30)
    lateness: timedelta = timedelta(minutes=2)


DEFAULT_WINDOW_CONFIG = WindowConfig()


def compute_window_statistics(
    readings_df: DataFrame,
    config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    rules: Rules = DEFAULT_RULES,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute means, min and max temperature, counts and any `extra_aggs` per location and `window_end`.

    Pass raw readings, not points: the statistics ignore nulls and default to 0 only when a window has no values.
    """
    if readings_df.isStreaming:
        readings_df = readings_df.withWatermark(
            "event_time", format_interval(config.lateness)
        )
    return (
        fill_missing_location(readings_df)
        .groupBy(
            window(
                "event_time",
                format_interval(config.size),
                format_interval(config.slide),
            ),
            "location",
        )
        .agg(*_window_aggregates(rules), *alias_columns(extra_aggs))
        .select(
            "location",
            col("window.end").alias("window_end"),
            *WINDOW_VALUE_COLUMNS,
            *WINDOW_COUNT_COLUMNS,
            *extra_aggs,
        )
    )


def archive_windows(
    archive_df: DataFrame,
    config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    rules: Rules = DEFAULT_RULES,
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate an archive and compute the same result as `compute_window_statistics`, in a single shuffle.

    Windows are indexed by start time and grouped into short chunks. All readings for a location and chunk share a
    partition, so deduplication and aggregation run locally. Only readings near a chunk boundary are replicated.
    """
    size, slide = config.size, config.slide
    if not timedelta(0) < slide <= size:
        raise ValueError(
            "the step of the windows must be positive and no longer than they are"
        )
    windows_per_reading = math.ceil(size / slide)
    chunk_size = _WINDOW_SIZES_PER_CHUNK * windows_per_reading
    chunk_id = col("stretch")
    first_window = bucket_index(shift_time("event_time", -size), slide) + 1
    last_window = bucket_index("event_time", slide)
    partitioned_df = (
        fill_missing_location(drop_null_keys(archive_df))
        .withColumn(
            "stretch",
            explode(
                sequence(
                    floor_div(first_window, chunk_size),
                    floor_div(last_window, chunk_size),
                )
            ),
        )
        .repartitionByRange(
            estimate_task_count(
                archive_df.sparkSession, archive_df.count() * windows_per_reading
            ),
            "stretch",
            "location",
        )
    )
    window_indices = sequence(
        greatest(first_window, chunk_id * chunk_size),
        least(last_window, (chunk_id + 1) * chunk_size - 1),
    )
    window_end = timestamp_micros(col("window") * to_micros(slide) + to_micros(size))
    return (
        deduplicate_by_key(
            partitioned_df, ["reading_id", "event_time", "stretch", "location"]
        )
        .withColumn("window", explode(window_indices))
        .groupBy("window", "stretch", "location")
        .agg(*_window_aggregates(rules), *alias_columns(extra_aggs))
        .select(
            "location",
            window_end.alias("window_end"),
            *WINDOW_VALUE_COLUMNS,
            *WINDOW_COUNT_COLUMNS,
            *extra_aggs,
        )
    )


def compute_windows_ending_in(
    readings_df: DataFrame,
    span: Span,
    config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the windows that end within `span`, using only the readings that can fall into them."""
    in_range_df = readings_df.filter(
        Span(span.start - config.size, span.stop).holds("event_time")
    )
    return compute_window_statistics(in_range_df, config, rules).filter(
        span.holds("window_end")
    )


def _window_aggregates(rules: Rules) -> list[Column]:
    metric_aggs = [
        *(avg(metric) for metric in _AVERAGED_METRICS),
        F.max("temperature"),
        F.min("temperature"),
    ]
    return [
        *(
            null_to_zero(agg).alias(name)
            for name, agg in zip(WINDOW_VALUE_COLUMNS, metric_aggs, strict=True)
        ),
        count_if(is_anomalous(rules)).alias("anomaly_count"),
        count("*").alias("reading_count"),
    ]
