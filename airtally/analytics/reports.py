"""Air-quality reports aggregated by location, day, band and grid cell."""

import itertools
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    unix_micros,
    when,
)

from airtally.functions import clock
from airtally.functions.bands import METRIC_BANDS, aqi_label, settled
from airtally.functions.clock import DAY, HOUR, SECOND, utc_day, utc_hour
from airtally.functions.geo import has_valid_coordinates
from airtally.functions.rules import DEFAULT_RULES, Rules, is_anomalous
from airtally.functions.shapes import (
    aggregate_labelled_rows,
    aggregate_rows,
    alias_columns,
    explode_labelled_rows,
)
from airtally.functions.values import array_median, finite, is_finite
from airtally.operators.medians import compute_large_group_medians
from airtally.operators.readings import get_current_readings, fill_missing_location
from airtally.operators.skew import BusyKeys
from airtally.operators.timelines import build_timelines
from airtally.operators.versions import top_n_per_group
from airtally.schemas import METRICS
from airtally.sources.scratch import materialize

# The World Health Organization's 2021 guideline levels for daily means, in µg/m³.
DAILY_LIMITS = {"pm2_5": 15.0, "pm10": 45.0}

_REPORTED_MEANS = ("temperature", "humidity", "co2_ppm", "aqi")


def count_by_band(points: DataFrame) -> DataFrame:
    """Return the count and share of values in each colour band, per location and metric."""
    band_aggs = [
        {
            "field": lit(metric),
            "band": lit(colour),
            "point_count": count_if(bands.of(col(metric)) == colour),
        }
        for metric, bands in METRIC_BANDS.items()
        for colour in (bands.base, *bands.steps)
    ]
    counts = aggregate_rows(points, ["location"], band_aggs).filter(
        col("point_count") > 0
    )
    return _with_share(counts, "location", "field")


def compute_label_shares(points: DataFrame) -> DataFrame:
    """Compute the share of each AQI label per location and day. Unlabelled values form their own group."""
    labelled = points.withColumns(
        {"day": utc_day("event_time"), "label": aqi_label(col("aqi"))}
    )
    counts = labelled.groupBy("location", "day", "label").agg(
        count("*").alias("point_count")
    )
    return _with_share(counts, "location", "day")


def _with_share(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.withColumn(
        "share",
        col("point_count") / F.sum("point_count").over(Window.partitionBy(*keys)),
    )


def build_daily_report(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate readings by location and day, with subtotals for each and a grand total.

    The cube expands its input fourfold, so readings are pre-aggregated to one row per sensor and day.
    """
    daily_sensor_stats = (
        get_current_readings(archive)
        .groupBy("location", utc_day("event_time").alias("day"), "sensor_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_anomalous(rules)).alias("anomalies"),
            F.min(finite("temperature")).alias("lowest"),
            F.max(finite("temperature")).alias("highest"),
            *(
                F.sum(finite(metric)).alias(f"sum_{metric}")
                for metric in _REPORTED_MEANS
            ),
            *(
                count(finite(metric)).alias(f"count_{metric}")
                for metric in _REPORTED_MEANS
            ),
        )
    )
    level = array(*map(lit, ("location_day", "location", "day", "all")))[
        grouping_id().cast("int")
    ]
    mean_temperature, *other_means = (
        try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")).alias(
            f"avg_{metric}"
        )
        for metric in _REPORTED_MEANS
    )
    report = daily_sensor_stats.cube("location", "day").agg(
        level.alias("level"),
        F.sum("readings").alias("reading_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        F.sum("anomalies").alias("anomaly_count"),
        mean_temperature,
        F.min("lowest").alias("min_temperature"),
        F.max("highest").alias("max_temperature"),
        *other_means,
    )
    return report.select("level", *report.drop("level").columns)


def rank_locations_by_aqi(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` locations with the highest mean AQI for each day."""
    daily_aqi = (
        get_current_readings(archive)
        .filter(is_finite("aqi"))
        .groupBy(utc_day("event_time").alias("day"), "location")
        .agg(avg("aqi").alias("avg_aqi"), count("*").alias("reading_count"))
    )
    ranked = top_n_per_group(
        daily_aqi, ["day"], [F.round("avg_aqi", 9).desc(), "location"], top_n
    )
    return ranked.select("day", "position", "location", "avg_aqi", "reading_count")


def compute_limit_exceedances(
    archive: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS, min_hours: int = 18
) -> DataFrame:
    """Compare each location's daily means with `limits`; `exceeded` is null with under `min_hours` hours of data.

    The daily mean averages hourly means, so a burst of readings during a pollution spike does not bias it.
    """
    hourly_means = (
        get_current_readings(archive)
        .groupBy("location", utc_day("event_time").alias("day"), utc_hour("event_time"))
        .agg(*(avg(finite(field)).alias(field) for field in limits))
    )
    daily_aggs = {
        field: {
            "hour_count": count(field),
            "daily_mean": avg(field),
            "daily_limit": lit(float(limit)),
        }
        for field, limit in limits.items()
    }
    exceeded = when(
        col("hour_count") >= min_hours, settled("daily_mean") > col("daily_limit")
    )
    daily_means = aggregate_labelled_rows(
        hourly_means, ["location", "day"], "field", daily_aggs
    ).filter(col("hour_count") > 0)
    return daily_means.withColumn("exceeded", exceeded)


def compute_diurnal_profile(archive: DataFrame) -> DataFrame:
    """Compute each metric's count, mean, exact median and standard deviation per location and hour of day."""
    keys = ["location", "hour_of_day"]

    def with_hour_of_day(readings: DataFrame) -> DataFrame:
        return readings.withColumn("hour_of_day", utc_hour("event_time"))

    def build_summary_aggs(col_name: str) -> dict[str, Column]:
        return {
            "value_count": count(col_name),
            "mean_value": avg(col_name),
            "stddev_value": stddev_samp(col_name),
        }

    def aggregate_unskewed(unskewed_df: DataFrame) -> DataFrame:
        metric_aggs = {
            metric: build_summary_aggs(metric) | {"values": collect_list(metric)}
            for metric in METRICS
        }
        aggregated = aggregate_labelled_rows(
            unskewed_df.repartition(*keys), keys, "field", metric_aggs
        )
        return aggregated.filter(col("value_count") > 0).withColumn(
            "median", array_median("values")
        )

    def aggregate_skewed(skewed_df: DataFrame) -> DataFrame:
        unpivoted = materialize(skewed_df, "busy-hours").unpivot(
            keys, list(METRICS), "field", "value"
        )
        medians = compute_large_group_medians(unpivoted, [*keys, "field"], "value")
        return (
            unpivoted.groupBy(*keys, "field")
            .agg(*alias_columns(build_summary_aggs("value")))
            .join(medians, [*keys, "field"])
        )

    metric_values = with_hour_of_day(get_current_readings(archive)).select(
        *keys, *(finite(metric).alias(metric) for metric in METRICS)
    )
    profile = BusyKeys.of(with_hour_of_day(fill_missing_location(archive)), keys).route(
        metric_values, quiet=aggregate_unskewed, busy=aggregate_skewed
    )
    median = col("median").alias("median_value")
    return profile.select(
        "location",
        "field",
        "hour_of_day",
        "value_count",
        "mean_value",
        median,
        "stddev_value",
    )


def compute_correlations(archive: DataFrame) -> DataFrame:
    """Compute Pearson correlation per location and metric pair; null for under three samples or a constant metric."""
    metric_pairs = list(itertools.combinations(METRICS, 2))
    exploded_pairs = explode_labelled_rows(
        "pair",
        {
            index: {"a": col(a), "b": col(b)}
            for index, (a, b) in enumerate(metric_pairs)
        },
    )
    field_a, field_b = (
        lit(list(names))[col("pair")] for names in zip(*metric_pairs, strict=True)
    )

    a = when(col("b").isNotNull(), col("a"))
    b = when(col("a").isNotNull(), col("b"))
    is_defined = (count(a) >= 3) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop(a) * stddev_pop(b))
    return (
        get_current_readings(archive)
        .withColumns({metric: finite(metric) for metric in METRICS})
        .select("location", exploded_pairs)
        .groupBy("location", "pair")
        .agg(
            count(a).alias("pair_count"),
            when(is_defined, coefficient).alias("correlation"),
        )
        .select(
            "location",
            field_a.alias("field_a"),
            field_b.alias("field_b"),
            "pair_count",
            "correlation",
        )
    )


def aggregate_aqi_by_grid_cell(
    archive: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate AQI by day and grid cell. Coordinates of exactly (0, 0) mean no GPS fix and are excluded."""
    has_gps_fix = has_valid_coordinates() & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    return (
        get_current_readings(archive)
        .filter(is_finite("aqi") & has_gps_fix)
        .groupBy(
            utc_day("event_time").alias("day"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_col"),
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def compute_exposure(
    archive: DataFrame, max_fill_duration: timedelta = HOUR
) -> DataFrame:
    """Sum exposure seconds per sensor, day and AQI band, forward-filling each reading up to `max_fill_duration`."""
    intervals = (
        build_timelines(archive, ["aqi"], is_finite("aqi"))
        .with_previous(since="event_time", held_aqi="aqi")
        .rows
    )
    micros_per_day = clock.to_micros(DAY)
    start = unix_micros("since")
    stop = least(unix_micros("event_time"), start + clock.to_micros(max_fill_duration))
    day_indices = sequence(
        clock.floor_div(start, micros_per_day),
        clock.floor_div(stop - 1, micros_per_day),
    )
    day_start = col("day_index") * micros_per_day
    overlap_micros = least(stop, day_start + micros_per_day) - greatest(
        start, day_start
    )
    return (
        intervals.filter(col("since").isNotNull())
        .withColumn("day_index", explode(day_indices))
        .groupBy(
            "sensor_id",
            date_from_unix_date(col("day_index").cast("int")).alias("day"),
            METRIC_BANDS["aqi"].of(col("held_aqi")).alias("band"),
        )
        .agg((F.sum(overlap_micros) / clock.to_micros(SECOND)).alias("seconds"))
    )
