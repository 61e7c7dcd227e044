"""Policy for skipping and recording late or future-dated readings."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from airtally.operators.readings import clock_is_not_ahead
from airtally.operators.windows import DEFAULT_WINDOW_CONFIG
from airtally.sources.tables import KeyedTable, TableSpec

log = logging.getLogger(__name__)

SKIPPED_TABLE = TableSpec(
    schema="sensor_id string, event_time timestamp, arrived_at timestamp, reason string",
    key=("arrived_at", "sensor_id", "event_time"),
    version=("reason",),
    time="arrived_at",
)


@dataclass(frozen=True)
class TimelinessPolicy:
    """Limits on how late or future-dated a stream's readings may be.

    State is retained for `lateness` behind the latest event time, so a far-future reading would evict all of it.
    `max_ahead` prevents this for readings whose event time exceeds their arrival time by more than that. Skipped
    readings are recorded in the `skipped` table with the reason `ahead` or `late`.
    """

    lateness: timedelta = DEFAULT_WINDOW_CONFIG.lateness
    max_ahead: timedelta | None = None
    skipped: KeyedTable | None = None

    def is_ahead(self) -> Column:
        return (
            lit(False)
            if self.max_ahead is None
            else ~clock_is_not_ahead(self.max_ahead)
        )

    def record(self, skipped_df: DataFrame, batch_id: int) -> None:
        if self.skipped is None:
            return
        reason = when(self.is_ahead(), "ahead").otherwise("late")
        if count := self.skipped.upsert_batch(
            skipped_df.withColumn("reason", reason), batch_id
        ):
            log.warning(
                "batch %d left out %d readings; see %s",
                batch_id,
                count,
                self.skipped.generations.root,
            )


# Suitable for a backlog processed as a single batch, where no reading is late.
DEFAULT_TIMELINESS = TimelinessPolicy()
