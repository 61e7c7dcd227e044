"""Jobs that run a derived streaming query over all recorded data and return its output table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.plans.moments import ARCHIVE_CUTOFFS, RESTART_CUTOFFS, TOPIC_CUTOFFS
from airtally.sources.dataset import (
    read_archive,
    read_catalog,
    read_messages,
    read_table,
    get_recorded_topic,
    read_table_stream,
)
from airtally.sources.frames import read_or_empty
from airtally.sources.scratch import create_unique_folder
from airtally.sources.tables import KeyedTable
from airtally.sources.topic import FolderTopic
from airtally.streaming import feeds, live_totals
from airtally.streaming.deployment import FEEDS
from airtally.streaming.replay import Replay
from airtally.streaming.runner import ZERO_INTERVAL_TRIGGER, RunConfig, await_all


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate the topic's readings to remove producer retries."""
    return _run_on_backlog(spark, data_dir, "distinct", home).drop("first_seen")


def stream_enrich_samples(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Enrich each device sample with its sensor's location from the catalog."""
    home = home or create_unique_folder(spark, "enriched")
    samples_stream = read_table_stream(spark, data_dir, "device_samples")
    catalog_df = read_catalog(spark, data_dir)
    run_config = RunConfig(f"{home}/progress/samples")
    existing_samples_df = read_table(spark, data_dir, "device_samples")
    await_all(
        feeds.start_enrichment(
            samples_stream,
            catalog_df,
            f"{home}/samples",
            run_config,
            sized_by=existing_samples_df,
        )
    )
    return read_or_empty(spark, f"{home}/samples", feeds.ENRICHED_SAMPLES_SCHEMA)


def stream_latest_state(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Track each sensor's latest reading across batches. Late readings never overwrite newer state."""
    replay = Replay(read_archive(spark, data_dir).drop("latitude", "longitude"), cuts)
    home = create_unique_folder(spark, "latest-state")
    table = KeyedTable(spark, f"{home}/state", feeds.LATEST_STATE_TABLE)
    replay.play_to(
        feeds.start_latest_state(
            replay.stream(), table, RunConfig(f"{home}/progress", ZERO_INTERVAL_TRIGGER)
        )
    )
    return table.read()


def stream_anomaly_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sessionize each location's anomalies into incidents using a two-minute inactivity gap."""
    return _run_on_backlog(spark, data_dir, "incidents", home).drop("batch_id")


def stream_band_changes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Emit an event whenever a sensor's AQI changes colour band."""
    return _run_on_backlog(spark, data_dir, "bands", home)


def stream_corroborated_anomalies(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """For each alarm, count the other sensors at the same location that raised one within a minute of it."""
    return _run_on_backlog(spark, data_dir, "alarms", home)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = RESTART_CUTOFFS
) -> DataFrame:
    """Emit an alert when a sensor is inactive for more than five minutes, and close it if reporting resumes."""
    return _run_in_batches(spark, data_dir, "silences", cuts).read()


def stream_live_totals(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = TOPIC_CUTOFFS
) -> DataFrame:
    """Refresh the dashboard's four KPIs after each batch and return them as of the topic's last message."""
    table = _run_in_batches(spark, data_dir, "totals", cuts)
    return live_totals.get_latest_totals(table)


def _run_on_backlog(
    spark: SparkSession, data_dir: str, feed: str, home: str | None
) -> DataFrame:
    home = home or create_unique_folder(spark, feed)
    table = KeyedTable(spark, f"{home}/{feed}", FEEDS[feed].layout)
    await_all(
        FEEDS[feed].start(
            get_recorded_topic(data_dir).subscribe(spark),
            table,
            RunConfig(f"{home}/progress/{feed}"),
        )
    )
    return table.read()


def _run_in_batches(
    spark: SparkSession, data_dir: str, feed: str, cuts: Sequence[datetime]
) -> KeyedTable:
    home = create_unique_folder(spark, feed)
    replay = Replay(read_messages(spark, data_dir), cuts)
    table = KeyedTable(spark, f"{home}/{feed}", FEEDS[feed].layout)
    run_config = RunConfig(f"{home}/progress", ZERO_INTERVAL_TRIGGER)
    replay.play_to(
        FEEDS[feed].start(FolderTopic(replay.inbox).subscribe(spark), table, run_config)
    )
    return table
