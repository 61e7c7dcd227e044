"""Stream processor with two branches over one topic: one stores readings, the other maintains window statistics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.messages import (
    select_accepted_readings,
    decode,
    select_rejected_messages,
)
from airtally.operators.readings import to_points, clock_is_not_ahead
from airtally.operators.windows import compute_window_statistics
from airtally.sources.frames import held
from airtally.sources.measurements import READING_MEASUREMENT, WINDOW_MEASUREMENT
from airtally.sources.quarantine import QUARANTINE_TABLE
from airtally.sources.store import READING_TABLE, WINDOW_TABLE
from airtally.sources.tables import KeyedTable
from airtally.sources.topic import open_topic
from airtally.streaming.runner import await_all, await_first
from airtally.streaming.settings import ProcessorSettings
from airtally.streaming.targets import open_target

log = logging.getLogger(__name__)

READING_BRANCH = "readings"
WINDOW_BRANCH = "windows"


@dataclass(frozen=True)
class BatchReport:
    """The number of points a branch wrote in one non-empty batch."""

    branch: str
    batch_id: int
    points: int


class Processor:
    """Runs each branch as a query with its own checkpoint and trigger, so slow window batches never block readings."""

    def __init__(
        self,
        spark: SparkSession,
        settings: ProcessorSettings,
        on_batch: Callable[[BatchReport], None] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.on_batch = on_batch
        self.decoded = decode(
            open_topic(settings.source, settings.max_per_batch).subscribe(spark)
        )
        self.rejects = KeyedTable(
            spark, settings.rejects_table, QUARANTINE_TABLE, settings.tidy_every
        )

    def run(self) -> None:
        """Run both branches until one stops or fails, or, in drain mode, until both have caught up."""
        await_termination = await_all if self.settings.drain else await_first
        await_termination(*self.start())

    def start(self) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both branches, stopping the first if the second fails to start."""
        readings_query = self.start_readings()
        try:
            return readings_query, self.start_windows()
        except BaseException:
            readings_query.stop()
            raise

    def start_readings(self) -> StreamingQuery:
        """Upsert every valid reading regardless of lateness, and quarantine invalid messages with a rejection reason."""
        settings = self.settings
        write_batch = open_target(
            self.spark,
            settings.readings_target,
            READING_TABLE,
            READING_MEASUREMENT,
            settings,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with held(batch_df):
                points_written = write_batch(
                    to_points(select_accepted_readings(batch_df), settings.rules),
                    batch_id,
                )
                self.rejects.upsert_batch(select_rejected_messages(batch_df), batch_id)
            self._report(BatchReport(READING_BRANCH, batch_id, points_written))

        return settings.run_of(READING_BRANCH, settings.reading_trigger).each_batch(
            self.decoded, process_batch
        )

    def start_windows(self) -> StreamingQuery:
        """Upsert the windows updated by each batch. Late readings for closed windows are dropped."""
        settings = self.settings
        write_batch = open_target(
            self.spark,
            settings.windows_target,
            WINDOW_TABLE,
            WINDOW_MEASUREMENT,
            settings,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._report(
                BatchReport(WINDOW_BRANCH, batch_id, write_batch(batch_df, batch_id))
            )

        readings = select_accepted_readings(self.decoded)
        if settings.max_ahead is not None:
            readings = readings.filter(clock_is_not_ahead(settings.max_ahead))
        window_stats = compute_window_statistics(
            readings, settings.windowing, settings.rules
        )
        return settings.run_of(WINDOW_BRANCH, settings.window_trigger).each_batch(
            window_stats, process_batch, "update"
        )

    def _report(self, report: BatchReport) -> None:
        if report.points == 0:
            return
        log.info(
            "batch %d of the %s branch wrote %d points",
            report.batch_id,
            report.branch,
            report.points,
        )
        if self.on_batch is not None:
            self.on_batch(report)
