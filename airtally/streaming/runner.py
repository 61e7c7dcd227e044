"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.functions.clock import format_interval
from airtally.session import session_settings
from airtally.sources import files

ZERO_INTERVAL_TRIGGER = timedelta(0)

# By default Spark filters late rows using the previous batch's watermark, so results depend on whether a no-data
# batch ran in between. With a single watermark, lateness depends only on the data and no-data batches can be disabled.
_SINGLE_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a locally mounted file system, renames are atomic and Hadoop writes its own checksums. Spark's defaults target
# other file systems and would spawn several processes per checkpoint file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.05
_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunConfig:
    """A query's checkpoint location and trigger interval. Without a `trigger`, it processes available data and stops."""

    checkpoint: str
    trigger: timedelta | None = None

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. After a failure, the same batch is reprocessed."""
        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append every row exactly once to the Parquet table at `path`."""
        return self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", path)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with config overrides. It copies the session config at startup, so they are then reverted."""
        trigger_options = (
            {"availableNow": True}
            if self.trigger is None
            else {"processingTime": format_interval(self.trigger)}
        )
        checkpoint_defaults = (
            _LOCAL_CHECKPOINT_CONF
            if files.is_local_filesystem(spark, self.checkpoint)
            else {}
        )
        with _start_lock:
            checkpoint_conf = {
                name: spark.conf.get(name, value)
                for name, value in checkpoint_defaults.items()
            }
            with session_settings(spark, checkpoint_conf | _SINGLE_WATERMARK_CONF):
                return (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger_options)
                    .start()
                )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise the error."""
    _await_queries(queries, any)


def await_first(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, then stop the others. If it failed, raise the error."""
    _await_queries(queries, all)


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def _await_queries(
    queries: tuple[StreamingQuery, ...], should_continue: Callable[[list[bool]], bool]
) -> None:
    try:
        while should_continue(
            [not query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            pass
    finally:
        stop_all(queries)
