"""The quarantine (dead-letter) table, which keeps rejected messages for inspection and replay."""

from pyspark.sql import DataFrame

from airtally.operators.messages import (
    ARRIVAL_ORDER,
    select_accepted_readings,
    decode,
    select_rejected_messages,
)
from airtally.schemas import WIRE_READING_SCHEMA
from airtally.sources.frames import held
from airtally.sources.tables import KeyedTable, TableSpec

_ARRIVAL_SCHEMA = "msg_partition bigint, msg_offset bigint, arrived_at timestamp"

# Both tables are keyed by a message's position in the topic. All versions of a key are identical, so any can be kept.
QUARANTINE_TABLE = TableSpec(
    schema=f"{_ARRIVAL_SCHEMA}, reason string, msg_key binary, payload binary",
    key=ARRIVAL_ORDER,
    version=("msg_offset",),
    time="arrived_at",
)
ACCEPTED_TABLE = TableSpec(
    schema=f"{_ARRIVAL_SCHEMA}, {WIRE_READING_SCHEMA}, event_time timestamp",
    key=ARRIVAL_ORDER,
    version=("msg_offset",),
    time="arrived_at",
)


def route_messages(
    messages: DataFrame, readings: KeyedTable, quarantine: KeyedTable
) -> None:
    """Decode a topic dump, upserting valid messages into `readings` and raw rejected messages into `quarantine`."""
    with held(decode(messages)) as decoded:
        readings.upsert(select_accepted_readings(decoded))
        quarantine.upsert(select_rejected_messages(decoded))
