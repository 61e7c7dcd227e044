"""The sensor message topic: either a Kafka topic or a folder of Parquet files that emulates one.

Both return the columns of `schemas.MESSAGES_SCHEMA` on read and expect `msg_key` and `payload` on write.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from airtally.schemas import MESSAGES_SCHEMA
from airtally.sources.frames import repartition_if_small

KAFKA_FORMAT = "kafka"
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str
    max_per_batch: int | None = None

    def read_options(self, min_partitions: int) -> dict[str, str]:
        """Return source options that start a new query at the latest offsets and tolerate expired offsets.

        Messages are keyed by sensor, so a hot sensor skews its partition; `minPartitions` splits it across tasks.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "minPartitions": str(min_partitions),
        }
        return options | (
            {"maxOffsetsPerTrigger": str(self.max_per_batch)}
            if self.max_per_batch
            else {}
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format(KAFKA_FORMAT).options(
            **self.write_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by the Parquet files that arrive in a folder; `max_per_batch` is a number of files."""

    path: str
    max_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.max_per_batch} if self.max_per_batch else {}
        )
        messages = (
            spark.readStream.schema(MESSAGES_SCHEMA)
            .options(**options)
            .parquet(self.path, recursiveFileLookup=True)
        )
        return repartition_if_small(messages, self.path, by="msg_offset")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        messages = spark.read.schema(MESSAGES_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return repartition_if_small(messages, self.path, by="msg_offset")

    def publish(self, messages: DataFrame) -> None:
        """Append the messages with the current timestamp and with offsets that are unique within this call."""
        messages.select(
            monotonically_increasing_id().alias("msg_offset"),
            spark_partition_id().cast("bigint").alias("msg_partition"),
            current_timestamp().alias("arrived_at"),
            "msg_key",
            "payload",
        ).write.parquet(self.path, "append")


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(col("msg_key").alias("key"), col("payload").alias("value"))


def open_topic(
    address: str, max_per_batch: int | None = None
) -> KafkaTopic | FolderTopic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, max_per_batch)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address}")
    return KafkaTopic(servers, name, max_per_batch)
