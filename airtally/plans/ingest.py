"""Ingestion jobs that publish, decode and validate messages, and run the processor's reading and window branches."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, substring_index

from airtally.functions.values import null_to_zero
from airtally.operators import messages
from airtally.plans.moments import RESTART_CUTOFFS, TOPIC_CUTOFFS
from airtally.schemas import METRICS, WIRE_FIELDS
from airtally.sources import files
from airtally.sources.dataset import (
    read_catalog,
    read_messages,
    read_samples,
    get_recorded_topic,
)
from airtally.sources.frames import create_small_df
from airtally.sources.quarantine import ACCEPTED_TABLE, QUARANTINE_TABLE, route_messages
from airtally.sources.repairs import recover_messages
from airtally.sources.scratch import create_unique_folder
from airtally.sources.store import POINT_COLUMNS, Store
from airtally.sources.tables import KeyedTable
from airtally.sources.topic import FolderTopic
from airtally.streaming.deployment import Deployment
from airtally.streaming.processor import (
    READING_BRANCH,
    WINDOW_BRANCH,
    BatchReport,
    Processor,
)
from airtally.streaming.replay import Replay
from airtally.streaming.runner import await_all
from airtally.streaming.settings import ProcessorSettings
from airtally.streaming.targets import LINE_FILES_PREFIX


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages that have a sensor ID into typed readings; unparseable timestamps become null."""
    decoded_df = messages.decode(get_recorded_topic(data_dir).read(spark)).filter(
        col("sensor_id").isNotNull()
    )
    return decoded_df.select("msg_partition", "msg_offset", *WIRE_FIELDS, "event_time")


def quarantine_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Route messages to the accepted or quarantine table, and return the quarantined ones with rejection reasons."""
    home = home or create_unique_folder(spark, "quarantine")
    quarantine = KeyedTable(spark, f"{home}/rejects", QUARANTINE_TABLE)
    route_messages(
        get_recorded_topic(data_dir).read(spark),
        KeyedTable(spark, f"{home}/accepted", ACCEPTED_TABLE),
        quarantine,
    )
    payload_bytes = null_to_zero(octet_length("payload")).cast("bigint")
    return quarantine.read().select(
        "msg_partition",
        "msg_offset",
        "arrived_at",
        "reason",
        payload_bytes.alias("payload_bytes"),
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish device samples as wire-format readings keyed by sensor, then read them back and decode them."""
    topic = FolderTopic(create_unique_folder(spark, "topic"))
    samples_df = read_samples(spark, data_dir)
    topic.publish(
        messages.encode(
            messages.samples_to_readings(samples_df, read_catalog(spark, data_dir))
        )
    )
    published_df = topic.read(spark).withColumn("text", col("payload").cast("string"))
    return messages.decode(published_df).select(
        col("msg_key").cast("string"),
        col("text").alias("payload"),
        "sensor_id",
        "location",
        "latitude",
        "longitude",
        "event_time",
        *METRICS,
    )


def ingest_readings_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the topic through the reading branch, and return the reading table."""
    home = home or create_unique_folder(spark, "ingest")
    await_all(Processor(spark, _backlog_settings(home, data_dir)).start_readings())
    return Store(spark, home).readings.read().select(*POINT_COLUMNS)


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Ingest the topic, then store and return the readings that can be recovered from quarantined messages."""
    home = home or create_unique_folder(spark, "recovery")
    processor = Processor(spark, _backlog_settings(home, data_dir))
    await_all(processor.start_readings())
    recovered_df = recover_messages(processor.rejects, Store(spark, home).readings)
    return recovered_df.select(
        "msg_partition",
        "msg_offset",
        "item",
        *POINT_COLUMNS,
        "id_from_key",
        "time_from_arrival",
    )


def window_stats_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the topic through the window branch as one backlog, and return the window table."""
    home = home or create_unique_folder(spark, "windows")
    await_all(Processor(spark, _backlog_settings(home, data_dir)).start_windows())
    return Store(spark, home).windows.read()


def window_stats_late_data(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = TOPIC_CUTOFFS
) -> DataFrame:
    """Replay the topic through the window branch in batches, so windows closed by the watermark drop late readings."""
    home = create_unique_folder(spark, "late-windows")
    replay = Replay(read_messages(spark, data_dir), cuts)
    replay.play_to(Processor(spark, replay.processor_settings(home)).start_windows())
    return Store(spark, home).windows.read()


def run_processor_with_restart(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = RESTART_CUTOFFS
) -> DataFrame:
    """Run the full processor, restarting it at each cutoff, and summarise both tables per location.

    The processor starts the same way as with `airtally process`, but uses an isolated environment so that a replay
    cannot write to the live tables.
    """
    home = create_unique_folder(spark, "processor")
    replay = Replay(read_messages(spark, data_dir), cuts)
    environment = {
        "AIRTALLY_HOME": home,
        "AIRTALLY_SOURCE": replay.inbox,
        "AIRTALLY_DRAIN": "true",
    }
    for _ in replay.deliver():
        Deployment(spark, environment).process()
    return Store(spark, home).inventory()


def batch_write_counts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = TOPIC_CUTOFFS
) -> DataFrame:
    """Run the processor with one micro-batch per replay batch, and count the points written by each branch."""
    home = create_unique_folder(spark, "write-counts")
    replay = Replay(read_messages(spark, data_dir), cuts)
    counts_by_branch, rows = Counter(), []

    def record_batch(report: BatchReport) -> None:
        counts_by_branch[report.branch] += report.points

    def flush_counts(delivery_number: int) -> None:
        if counts_by_branch:
            rows.append(
                (
                    delivery_number,
                    counts_by_branch.pop(READING_BRANCH, 0),
                    counts_by_branch.pop(WINDOW_BRANCH, 0),
                )
            )

    replay.play_to(
        *Processor(spark, replay.processor_settings(home), record_batch).start(),
        after_each=flush_counts,
    )
    return create_small_df(
        spark, rows, "delivery int, raw_points bigint, agg_points bigint"
    )


def live_topic_to_store(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the processor with an external time-series sink, and return each line protocol record with its measurement.

    The recorded topic replaces the broker and text files replace the sink. Only the addresses differ in a live run.
    """
    home = home or create_unique_folder(spark, "external-store")
    output_dir = f"{home}/outbox"
    branches = (READING_BRANCH, WINDOW_BRANCH)
    targets = {
        f"{branch}_target": f"{LINE_FILES_PREFIX}{output_dir}/branch={branch}"
        for branch in branches
    }
    files.make_dirs(spark, output_dir)
    Processor(spark, _backlog_settings(home, data_dir, **targets)).run()
    line = col("value")
    return spark.read.text(output_dir).select(
        substring_index(line, ",", 1).alias("measurement"), line.alias("line")
    )


def _backlog_settings(home: str, data_dir: str, **targets: str) -> ProcessorSettings:
    return ProcessorSettings.under(
        home, get_recorded_topic(data_dir).path, drain=True, **targets
    )
