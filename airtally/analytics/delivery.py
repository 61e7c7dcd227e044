"""Delivery analytics: duplicate, late and missing readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    octet_length,
    struct,
    when,
)

from airtally.functions import clock
from airtally.functions.clock import DAY, SECOND
from airtally.functions.shapes import aggregate_labelled_rows, any_of
from airtally.functions.values import null_to_zero
from airtally.operators.ordered import Ordered
from airtally.operators.readings import (
    POINT_KEY,
    clock_is_not_ahead,
    clock_is_not_reset,
    drop_null_keys,
    fill_missing_location,
    deduplicate_readings,
)
from airtally.operators.skew import join_lookup
from airtally.operators.windows import DEFAULT_WINDOW_CONFIG
from airtally.schemas import METRICS
from airtally.sources.scratch import materialize

DELAY_SECONDS = (0, 30, 120, 600, 3600)

_OFFSETS_PER_BLOCK = 2**16


def reconcile_counts(archive: DataFrame) -> DataFrame:
    """Count rows, transmissions, points, resent points and points with conflicting values per location and day."""

    def has_conflict(metric: str) -> Column:
        return (F.min(metric) != F.max(metric)) | count(metric).between(
            1, count("*") - 1
        )

    transmissions = (
        fill_missing_location(drop_null_keys(archive))
        .groupBy(*POINT_KEY, "reading_id", *METRICS)
        .count()
    )
    points = transmissions.groupBy(*POINT_KEY).agg(
        F.sum("count").alias("rows"),
        count("*").alias("sent"),
        any_of(map(has_conflict, METRICS)).alias("conflicting"),
    )
    return points.groupBy("location", clock.utc_day("event_time").alias("day")).agg(
        F.sum("rows").alias("row_count"),
        F.sum("sent").alias("sent_count"),
        count("*").alias("point_count"),
        count_if(col("sent") > 1).alias("resent_points"),
        count_if("conflicting").alias("conflict_points"),
    )


def count_late_readings(
    archive: DataFrame,
    delay_seconds: Sequence[int] = DELAY_SECONDS,
    batch_interval: timedelta = 30 * SECOND,
    slide: timedelta = DEFAULT_WINDOW_CONFIG.slide,
) -> DataFrame:
    """Count the readings that would miss one or both of their two windows under each watermark delay.

    A batch's `front` is the maximum event time across all earlier batches. Only batches are sorted, not readings.
    """
    valid_readings = drop_null_keys(archive).filter(clock_is_not_ahead())
    batched = valid_readings.select(
        "reading_id",
        "event_time",
        clock.bucket_start("arrived_at", batch_interval).alias("batch"),
    )
    batches = batched.groupBy("batch").agg(F.max("event_time").alias("newest"))
    prior_max_times = Ordered.in_blocks(
        batches, [], ["batch"], clock.bucket_index("batch", DAY)
    ).running(maxima={"front": col("newest")}, with_own_row=False)
    first_window_end = clock.bucket_end("event_time", slide)
    lateness_df = join_lookup(
        deduplicate_readings(batched),
        materialize(prior_max_times.rows, "fronts"),
        ["batch"],
    ).select(clock.micros_between(first_window_end, "front").alias("overdue"))

    def count_missed_windows(delay: timedelta) -> dict[str, Column]:
        misses_first, misses_second = (
            col("overdue") >= clock.to_micros(cutoff)
            for cutoff in (delay, delay + slide)
        )
        return {
            "reading_count": count("*"),
            "missed_one": count_if(misses_first & ~misses_second),
            "missed_both": count_if(misses_second),
        }

    return aggregate_labelled_rows(
        lateness_df,
        [],
        "delay_seconds",
        {seconds: count_missed_windows(seconds * SECOND) for seconds in delay_seconds},
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    offset = col("msg_offset")
    offsets = messages.select("msg_partition", offset, "arrived_at")
    lagged = Ordered.in_blocks(
        offsets,
        ["msg_partition"],
        [offset],
        clock.floor_div(offset, _OFFSETS_PER_BLOCK),
    ).with_previous(before_offset=offset, before_time="arrived_at")
    missing_count = offset - col("before_offset") - 1
    return lagged.rows.filter(missing_count > 0).select(
        "msg_partition",
        (offset - missing_count).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "before_time",
        col("arrived_at").alias("after_time"),
    )


def summarize_clock_health(
    archive: DataFrame, lateness: timedelta = DEFAULT_WINDOW_CONFIG.lateness
) -> DataFrame:
    """Summarize each sensor's arrival delays and count its null, future, clock-reset and late timestamps.

    A reading is late if its delay exceeds `lateness`. A single future-dated reading advances the watermark and closes
    windows for the whole fleet.
    """
    readings = archive.filter(col("sensor_id").isNotNull()).select(
        "reading_id", "sensor_id", "event_time", "arrived_at"
    )
    delay = when(
        clock_is_not_ahead() & clock_is_not_reset(),
        clock.seconds_between("event_time", "arrived_at"),
    )
    return (
        readings.distinct()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(col("event_time").isNull()).alias("untimed_count"),
            count_if(~clock_is_not_ahead()).alias("ahead_count"),
            count_if(~clock_is_not_reset()).alias("reset_count"),
            count_if(delay > lateness.total_seconds()).alias("late_count"),
            avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def summarize_partition_load(
    messages: DataFrame, batch_interval: timedelta
) -> DataFrame:
    """Return each topic partition's message count, bytes, share of messages and peak batch (earliest on ties)."""
    batches = messages.groupBy(
        "msg_partition", clock.bucket_start("arrived_at", batch_interval).alias("start")
    ).agg(
        count("*").alias("messages"),
        F.sum(null_to_zero(octet_length("payload"))).alias("bytes"),
    )
    partitions = batches.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_messages"),
        min_by("start", struct(-col("messages"), "start")).alias("peak_start"),
    )
    return partitions.withColumn(
        "share", col("message_count") / messages.agg(count("*")).scalar()
    )
