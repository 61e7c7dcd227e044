"""Low-cost summaries of a large archive: approximate percentiles and distinct counts, heavy hitters and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from airtally.functions.clock import DAY, HOUR, bucket_start
from airtally.functions.shapes import (
    aggregate_labelled_rows,
    alias_columns,
    explode_labelled_rows,
)
from airtally.functions.values import finite
from airtally.operators.readings import (
    get_current_readings,
    drop_null_keys,
    fill_missing_location,
)
from airtally.operators.versions import top_n_per_group
from airtally.schemas import METRICS, SERIES_TAGS
from airtally.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14
# A sketch of this size takes about 50 KB and has a rank error within 0.15% at 99% confidence.
_KLL_SIZE = 2000


def estimate_metric_percentiles(archive: DataFrame) -> DataFrame:
    """Estimate percentiles per location and metric with mergeable KLL sketches. Each estimate is an observed value."""
    sketch_aggs = {
        metric: {
            "value_count": count(finite(metric)),
            "sketch": kll_sketch_agg_double(finite(metric), _KLL_SIZE),
        }
        for metric in METRICS
    }
    percentiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        aggregate_labelled_rows(
            get_current_readings(archive), ["location"], "field", sketch_aggs
        )
        .filter(col("value_count") > 0)
        .select("location", "field", "value_count", *alias_columns(percentiles))
    )


def build_hourly_sensor_sketches(archive: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of sensor IDs per hour.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        drop_null_keys(archive)
        .groupBy(bucket_start("event_time", HOUR).alias("hour_start"))
        .agg(hll_sketch_agg(xxhash64("sensor_id"), _HLL_BITS).alias("sketch"))
    )


def active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active sensors per hour, per day and overall. An hour may have any number of sketches."""
    period_starts = {
        "hour": col("hour_start"),
        "day": bucket_start("hour_start", DAY),
        "all": lit(None).cast("timestamp"),
    }
    return (
        sketches.select(
            "sketch",
            explode_labelled_rows(
                "level",
                {
                    level: {"period_start": start}
                    for level, start in period_starts.items()
                },
            ),
        )
        .groupBy("level", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_sensors"))
    )


def find_heavy_hitters(archive: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find the sensors and locations that account for at least `1 / share_denominator` of the rows.

    Sensor cardinality is far below the row count, so exact counts cost no more than a sketch would.
    """
    readings = fill_missing_location(archive.filter(col("sensor_id").isNotNull()))
    series_counts = readings.groupBy(*SERIES_TAGS).count()
    return (
        series_counts.unpivot(["count"], list(SERIES_TAGS), "tag", "tag_value")
        .groupBy("tag", "tag_value")
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", series_counts.agg(F.sum("count")).scalar())
        .filter(col("estimated_rows") * share_denominator >= col("total_rows"))
    )


def sample_by_location(archive: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Deterministically sample up to `size` readings per location by taking those with the lowest hashes."""
    current_readings = get_current_readings(archive).select(
        "location", "reading_id", "sensor_id", "event_time", "aqi"
    )
    readings = materialize(current_readings, "readings").withColumn(
        "lot", xxhash64("reading_id", lit(seed))
    )
    sampled = top_n_per_group(
        readings, ["location"], ["lot", "reading_id"], size, "slot"
    )
    populations = readings.groupBy("location").agg(count("*").alias("population"))
    return sampled.join(populations, "location").select(
        "location", "slot", "population", "reading_id", "sensor_id", "event_time", "aqi"
    )
