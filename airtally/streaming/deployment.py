"""A deployment's topic, tables and streaming queries, configured from environment variables."""

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally import schemas
from airtally.sources.quarantine import QUARANTINE_TABLE
from airtally.sources.scratch import get_shared_root
from airtally.sources.store import RETENTION, Store
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.sources.topic import open_topic
from airtally.streaming import (
    band_changes,
    corroboration,
    feeds,
    incidents,
    live_totals,
    silence,
)
from airtally.streaming.carry import find_stale_state_folders
from airtally.streaming.processor import Processor
from airtally.streaming.runner import RunConfig, await_all, await_first
from airtally.streaming.settings import ProcessorSettings
from airtally.streaming.targets import get_table_folder
from airtally.streaming.timeliness import SKIPPED_TABLE, TimelinessPolicy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A table derived from the topic. `start` takes the messages, the table, a `RunConfig` and the named `options`."""

    start: Callable[..., StreamingQuery]
    layout: TableSpec
    options: tuple[str, ...] = ()


# Feeds without a `timeliness` option either use arrival time or handle clock skew themselves.
FEEDS = {
    "distinct": Feed(
        feeds.start_deduplication, feeds.DISTINCT_READING_TABLE, ("timeliness",)
    ),
    "incidents": Feed(
        incidents.start_incidents, incidents.INCIDENT_TABLE, ("timeliness", "rules")
    ),
    "alarms": Feed(
        corroboration.start_corroboration,
        corroboration.ALARM_CORROBORATION_TABLE,
        ("timeliness", "rules"),
    ),
    "bands": Feed(
        band_changes.start_band_changes, band_changes.NOTICE_TABLE, ("timeliness",)
    ),
    "silences": Feed(silence.start_silence_alerts, silence.ALERT_TABLE),
    "totals": Feed(
        live_totals.start_live_totals, live_totals.LIVE_TOTALS_TABLE, ("rules",)
    ),
    "latest": Feed(feeds.start_latest_messages, feeds.LATEST_MESSAGE_TABLE, ("rules",)),
}
FEED_TABLES = {name: feed.layout for name, feed in FEEDS.items()} | {
    f"{name}-skipped": SKIPPED_TABLE for name in ("incidents", "alarms", "bands")
}


class Deployment:
    """A deployment rooted at `AIRTALLY_HOME`, which defaults to `airtally` in the cluster's shared folder."""

    def __init__(
        self, spark: SparkSession, environment: Mapping[str, str] = os.environ
    ) -> None:
        home = (
            environment.get("AIRTALLY_HOME")
            or f"{get_shared_root(spark).rstrip('/')}/airtally"
        )
        settings = ProcessorSettings.from_environment(home, environment)
        log.info("the deployment's home is %s", home)
        self.spark = spark
        self.settings = settings
        self.store = Store(
            spark,
            home,
            get_table_folder(settings.readings_target),
            get_table_folder(settings.windows_target),
        )
        self.tables = {
            "readings": self.store.readings,
            "windows": self.store.windows,
            "rejects": KeyedTable(spark, settings.rejects_table, QUARANTINE_TABLE),
        }
        for name, layout in FEED_TABLES.items():
            self.tables[name] = KeyedTable(
                spark, f"{home}/{name}", layout, settings.tidy_every
            )

    def process(self) -> None:
        """Run both branches of the processor."""
        Processor(self.spark, self.settings).run()

    def watch(self, feed_names: Sequence[str]) -> None:
        """Run the named `FEEDS` with the window branch's trigger. As in the processor, the queries stop together."""
        await_termination = await_all if self.settings.drain else await_first
        with ExitStack() as stack:
            queries = []
            for name in feed_names:
                queries.append(self._start_feed(name))
                stack.callback(queries[-1].stop)
            await_termination(*queries)

    def enrich(self, samples_folder: str, catalog_df: DataFrame) -> None:
        """Stream device samples from a folder, add their locations and append them to the Parquet table `samples`."""
        readers = (self.spark.read, self.spark.readStream)
        output_path = f"{self.store.root}/samples"
        static_df, stream_df = (
            reader.schema(schemas.SAMPLES_SCHEMA).parquet(samples_folder)
            for reader in readers
        )
        await_all(
            feeds.start_enrichment(
                stream_df,
                catalog_df,
                output_path,
                self._run_of("samples"),
                sized_by=static_df,
            )
        )

    def maintain(self, now: datetime, retention: timedelta = RETENTION) -> list[str]:
        """Apply retention to the tables that grow with every message, and compact every table's closed partitions.

        Returns the folders that are no longer needed, for their owner to delete.
        """
        self.store.expire(now, retention)
        for name in ("rejects", "distinct"):
            self.tables[name].expire(now - retention)
        for table in self.tables.values():
            table.compact(before=now)
        return [
            *(
                folder
                for table in self.tables.values()
                for folder in table.spent_folders()
            ),
            *(
                folder
                for name in FEEDS
                for folder in find_stale_state_folders(self.spark, self._run_of(name))
            ),
            *live_totals.find_expired_point_folders(
                self.tables["totals"], self._run_of("totals")
            ),
        ]

    def _start_feed(self, name: str) -> StreamingQuery:
        """Start a feed. `max_ahead` defaults to the allowed lateness, as more would make on-time readings late."""
        feed = FEEDS[name]
        settings = self.settings
        lateness = self.settings.windowing.lateness
        max_ahead = lateness if settings.max_ahead is None else settings.max_ahead
        timeliness = TimelinessPolicy(
            lateness, max_ahead, self.tables.get(f"{name}-skipped")
        )
        available_options = {"rules": settings.rules, "timeliness": timeliness}
        messages = open_topic(settings.source, settings.max_per_batch).subscribe(
            self.spark
        )
        options = {option: available_options[option] for option in feed.options}
        return feed.start(messages, self.tables[name], self._run_of(name), **options)

    def _run_of(self, name: str) -> RunConfig:
        return self.settings.run_of(name, self.settings.window_trigger)
