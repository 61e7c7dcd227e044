"""Batch evaluation of chart requests in a single pass over the points."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from airtally.functions.clock import (
    MINUTE,
    SECOND,
    bucket_end,
    bucket_index,
    to_micros,
    micros_between,
)
from airtally.functions.shapes import choose_by_label
from airtally.functions.values import null_to_zero
from airtally.operators.skew import join_lookup
from airtally.schemas import METRICS, SERIES_TAGS

_MIN_SLOT_WIDTH = 15 * MINUTE
_MAX_SLOTS = 100_000


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a known field, a start before their stop time and a positive bucket width."""
    return requests.filter(
        col("field").isin(*METRICS)
        & (col("range_start") < col("range_stop"))
        & (col("every_seconds") > 0)
    )


def query_requested_series(
    points: DataFrame, requests: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the downsampled series for each valid request, including the request columns named in `also_by`.

    Uses a binned range join: requests are exploded into every time slot they overlap, so a point joins only to the
    requests in its slot. Slot width grows with the total requested duration to limit the number of exploded rows.
    """
    requests = filter_valid_requests(requests)
    min_start, max_stop, total_micros = requests.agg(
        null_to_zero(F.min(unix_micros("range_start"))),
        null_to_zero(F.max(unix_micros("range_stop"))),
        null_to_zero(F.sum(micros_between("range_start", "range_stop").cast("double"))),
    ).first()
    slot_width = max(
        _MIN_SLOT_WIDTH, timedelta(microseconds=total_micros // _MAX_SLOTS)
    )
    slots = sequence(
        bucket_index("range_start", slot_width), bucket_index("range_stop", slot_width)
    )

    time = col("event_time")
    points_in_range = points.filter(
        time.between(timestamp_micros(lit(min_start)), timestamp_micros(lit(max_stop)))
    )
    matched = join_lookup(
        points_in_range.select(
            *SERIES_TAGS, time, *METRICS, bucket_index(time, slot_width).alias("slot")
        ),
        requests.withColumn("slot", explode(slots)),
        ["slot"],
    ).filter((time >= col("range_start")) & (time < col("range_stop")))

    bucket = least(
        bucket_end(time, col("every_seconds").cast("bigint") * to_micros(SECOND)),
        "range_stop",
    )
    value = choose_by_label("field", {metric: col(metric) for metric in METRICS})
    group_keys = "request_id", *SERIES_TAGS, "field", *also_by, bucket.alias("time")
    return matched.groupBy(*group_keys).agg(avg(value).alias("value"))
