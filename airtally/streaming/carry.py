"""Streaming state that is persisted as a table between micro-batches.

Spark's arbitrary stateful operators send all rows for a key to one task. A DataFrame-based batch function can
pre-aggregate a hot sensor or location, split it across tasks, and emit partial results without waiting for a timeout.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.sources import files, scratch
from airtally.sources.frames import empty, held
from airtally.streaming.runner import RunConfig


@dataclass(frozen=True)
class BatchState:
    """State access for one micro-batch. Each batch writes to its own folder, so a retry reads the same input state."""

    spark: SparkSession
    folder: str
    schema: str
    batch_id: int

    def load(self) -> DataFrame:
        """Load the state saved by the previous batch."""
        if self.batch_id == 0:
            return empty(self.spark, self.schema)
        for attempt_path in self._attempts(self.batch_id - 1):
            if files.exists(self.spark, f"{attempt_path}/saved"):
                return self._read(attempt_path)
        raise RuntimeError(
            f"the state of batch {self.batch_id - 1} is missing from {self.folder}"
        )

    def save(self, df: DataFrame) -> DataFrame:
        """Write the state for the next batch and return it read back from storage. Every batch must call this."""
        attempt_path = scratch.create_unique_folder(
            self.spark, f"batch-{self.batch_id}", parent=self.folder
        )
        df.to(StructType.fromDDL(self.schema)).write.parquet(f"{attempt_path}/rows")
        files.touch(self.spark, f"{attempt_path}/saved")
        for stale_path in self._attempts(self.batch_id - 2):
            scratch.discard(self.spark, stale_path)
        return self._read(attempt_path)

    def _attempts(self, batch_id: int) -> list[str]:
        return scratch.find_folders(self.spark, f"batch-{batch_id}", self.folder)

    def _read(self, attempt_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{attempt_path}/rows")


def start_stateful_query(
    stream_df: DataFrame,
    state_schema: str,
    process_batch: Callable[[DataFrame, BatchState], None],
    run: RunConfig,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its state, which is stored in the query's checkpoint folder."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.tidying(batch_df.sparkSession), held(batch_df):
            process_batch(
                batch_df,
                BatchState(
                    batch_df.sparkSession, _get_state_root(run), state_schema, batch_id
                ),
            )

    return run.each_batch(stream_df, handle_batch)


def find_stale_state_folders(spark: SparkSession, run: RunConfig) -> list[str]:
    """Return the state folders that no batch will load again, but that a later run could not delete."""
    folders = scratch.find_folders(spark, "batch", _get_state_root(run))
    batch_id_by_folder = {folder: int(folder.rsplit("-", 2)[1]) for folder in folders}
    latest_batch_id = max(batch_id_by_folder.values(), default=0)
    return [
        folder
        for folder, batch_id in batch_id_by_folder.items()
        if batch_id < latest_batch_id - 1
    ]


def _get_state_root(run: RunConfig) -> str:
    return f"{run.checkpoint}/carry"
