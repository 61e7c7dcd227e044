"""Replay a recorded table as a stream, batched by arrival time."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import from_micros
from airtally.sources import files
from airtally.sources.scratch import create_unique_folder
from airtally.streaming.runner import ZERO_INTERVAL_TRIGGER, stop_all
from airtally.streaming.settings import ProcessorSettings


def split_into_batches(df: DataFrame, cuts: Sequence[datetime]) -> Iterator[DataFrame]:
    """Split `df` into consecutive batches by `arrived_at`; each timestamp in `cuts` starts a new batch."""
    for start, stop in itertools.pairwise([None, *sorted(cuts), None]):
        batch_df = df if start is None else df.filter(col("arrived_at") >= start)
        yield batch_df if stop is None else batch_df.filter(col("arrived_at") < stop)


class Replay:
    """Publishes recorded data to the source folder `inbox`, one batch at a time.

    All batches are staged in one pass. Each is then moved in whole, so a running query never reads a partial batch.
    """

    def __init__(self, df: DataFrame, cuts: Sequence[datetime]) -> None:
        self.spark = df.sparkSession
        self.schema = df.schema
        self.length = len(cuts) + 1
        self.inbox = create_unique_folder(self.spark, "inbox")
        self.waiting = f"{create_unique_folder(self.spark, 'replay')}/waiting"
        batch_index = sum(
            ((col("arrived_at") >= boundary).cast("int") for boundary in cuts), lit(0)
        )
        df.withColumn("delivery", batch_index).write.parquet(
            self.waiting, partitionBy="delivery"
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def processor_settings(self, base_dir: str) -> ProcessorSettings:
        """Return settings for a processor that consumes each batch as soon as it is published."""
        return ProcessorSettings.under(
            base_dir,
            self.inbox,
            reading_trigger=ZERO_INTERVAL_TRIGGER,
            window_trigger=ZERO_INTERVAL_TRIGGER,
        )

    def latest_arrival(self) -> datetime | None:
        """Return the latest arrival time published so far, which serves as the replay's current time."""
        published_df = self.spark.read.schema(self.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )
        return from_micros(
            published_df.agg(unix_micros(F.max("arrived_at"))).first()[0]
        )

    def deliver(self) -> Iterator[int]:
        """Publish one batch at a time, yielding its index before publishing the next."""
        for batch_index in range(self.length):
            staged_path = f"{self.waiting}/delivery={batch_index}"
            if files.exists(self.spark, staged_path):
                files.move(self.spark, staged_path, f"{self.inbox}/{batch_index}")
            yield batch_index

    def play_to(
        self,
        *queries: StreamingQuery,
        after_each: Callable[[int], None] = lambda batch_index: None,
    ) -> None:
        """Publish each batch and wait for the queries to process it as one micro-batch. Stop the queries when done."""
        try:
            for batch_index in self.deliver():
                # Wait twice: a file listing that began just before the batch was published can end the first wait early.
                for query in queries * 2:
                    query.processAllAvailable()
                after_each(batch_index)
        finally:
            stop_all(queries)
