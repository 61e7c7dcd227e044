"""Recovery of readings from rejected messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, try_validate_utf8

from airtally.functions import wire
from airtally.functions.clock import parse_timestamp
from airtally.functions.rules import DEFAULT_RULES, Rules
from airtally.functions.shapes import any_of, with_column_evaluated_once
from airtally.functions.values import is_finite
from airtally.operators.messages import ARRIVAL_ORDER
from airtally.operators.readings import to_points
from airtally.schemas import METRICS


def recovered_points(rejected_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a point for each payload object or array element that has a finite metric and a resolvable sensor id.

    A missing id falls back to the message key, and a missing or unparseable timestamp to the arrival time.
    `id_from_key` and `time_from_arrival` flag these fallbacks.
    """
    items_df = with_column_evaluated_once(
        wire.explode_payload_items(rejected_df),
        "sent_time",
        parse_timestamp(col("reading.timestamp")),
    )
    message_key = try_validate_utf8(col("msg_key").cast("string"))
    readings_df = items_df.select(
        *ARRIVAL_ORDER,
        "item",
        coalesce("reading.sensor_id", message_key).alias("sensor_id"),
        "reading.location",
        coalesce("sent_time", "arrived_at").alias("event_time"),
        *(f"reading.{metric}" for metric in METRICS),
        isnull("reading.sensor_id").alias("id_from_key"),
        isnull("sent_time").alias("time_from_arrival"),
    )
    return to_points(
        readings_df.filter(isnotnull("sensor_id") & any_of(map(is_finite, METRICS))),
        rules,
    )
