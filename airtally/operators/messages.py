"""Decode topic messages into typed readings, and encode device samples as topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, when

from airtally.functions import wire
from airtally.functions.clock import parse_timestamp
from airtally.functions.shapes import with_column_evaluated_once
from airtally.functions.values import (
    WIRE_LIMITS,
    aqi_from_pm25,
    clamp_and_round,
    null_to_zero,
)
from airtally.operators.skew import join_lookup
from airtally.schemas import MEASURED_METRICS, WIRE_FIELDS

# Sort key for messages with the same sensor and event time; the greatest is the latest arrival.
ARRIVAL_ORDER = ("arrived_at", "msg_partition", "msg_offset")


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message, adding its wire fields, its `event_time` and a rejection `reason` if it is invalid.

    The reason is the first match among `empty`, `not_object`, `no_sensor_id` and `bad_time`. Only rejected messages
    keep their `payload`. Malformed payloads never raise an error.
    """
    parsed_df = with_column_evaluated_once(
        wire.with_parsed_reading(messages),
        "event_time",
        parse_timestamp(col("reading.timestamp")),
    )
    reason = (
        when(null_to_zero(octet_length("payload")) == 0, "empty")
        .when(col("reading").isNull(), "not_object")
        .when(col("reading.sensor_id").isNull(), "no_sensor_id")
        .when(col("event_time").isNull(), "bad_time")
    )
    validated_df = parsed_df.select(
        *messages.columns, "reading.*", "event_time", reason.alias("reason")
    )
    return validated_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def select_accepted_readings(decoded_df: DataFrame) -> DataFrame:
    """Return the readings from decoded messages that have both a sensor ID and an event time."""
    return decoded_df.filter(col("reason").isNull()).select(
        *ARRIVAL_ORDER, *WIRE_FIELDS, "event_time"
    )


def select_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and rejection reason."""
    return decoded_df.filter(col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "reason", "msg_key", "payload"
    )


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    return select_accepted_readings(decode(messages))


def with_catalog_location(
    samples: DataFrame, catalog: DataFrame, skew_reference: DataFrame | None = None
) -> DataFrame:
    """Add each sensor's catalog location and coordinates, and a `listed` flag for whether it is in the catalog.

    For streaming input, `skew_reference` can supply historical samples for detecting skewed sensor IDs.
    """
    locations = catalog.select(
        "sensor_id", lit(True).alias("listed"), "location", "latitude", "longitude"
    )
    enriched_df = join_lookup(samples, locations, ["sensor_id"], "left", skew_reference)
    return enriched_df.withColumn("listed", col("listed").isNotNull())


def samples_to_readings(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prepare raw samples for encoding: clamp and round the metrics, and add the AQI and catalog location."""
    valid_samples = samples.filter(
        col("sensor_id").isNotNull() & col("sampled_at").isNotNull()
    )
    return (
        with_catalog_location(valid_samples, catalog)
        .withColumns(
            {
                name: clamp_and_round(name, WIRE_LIMITS[name])
                for name in MEASURED_METRICS
            }
        )
        .withColumns(
            {"aqi": aqi_from_pm25(col("pm2_5")), "event_time": col("sampled_at")}
        )
    )


def encode(readings: DataFrame) -> DataFrame:
    """Encode each reading as a message, keyed by sensor so that a sensor's messages stay in one topic partition."""
    return readings.select(
        col("sensor_id").cast("binary").alias("msg_key"),
        wire.encode_payload().alias("payload"),
    )
