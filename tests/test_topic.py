"""Test Kafka topic reads and writes, using a fake data source in place of the Kafka connector."""

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from airtally.sources.store import Store
from airtally.sources.topic import KafkaTopic, open_topic, to_kafka_records
from airtally.streaming.processor import Processor
from airtally.streaming.runner import ZERO_INTERVAL_TRIGGER
from airtally.streaming.settings import ProcessorSettings
from tests.support import at, make_message, make_messages_df, make_raw_message, values

EXPECTED_KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "subscribe": "air",
    "startingOffsets": "latest",
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": "1000",
}


class SingleRecordStreamReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 7}

    def read(self, start):
        record = (b"s1", make_message(7, 10)["payload"], "air", 2, 7, at(11))
        return iter([record] if start["next"] == 7 else []), {"next": 8}


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def simpleStreamReader(self, schema):
        assert {
            name: self.options[name] for name in EXPECTED_KAFKA_OPTIONS
        } == EXPECTED_KAFKA_OPTIONS
        return SingleRecordStreamReader()


def test_processor_subscribes_from_latest_offset_and_stores_records(
    spark, tmp_path, monkeypatch
):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "airtally.sources.topic.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    source = "kafka://broker.invalid:9092/air"
    settings = ProcessorSettings.under(
        str(tmp_path), source, reading_trigger=ZERO_INTERVAL_TRIGGER, max_per_batch=1000
    )
    readings_query = Processor(spark, settings).start_readings()
    try:
        readings_query.processAllAvailable()
    finally:
        readings_query.stop()
    stored_df = Store(spark, str(tmp_path)).readings.read()
    assert values(
        stored_df, "event_time", "arrived_at", "msg_partition", "msg_offset"
    ) == [(at(10), at(11), 2, 7)]


def test_published_records_include_key_and_require_all_acks(spark):
    records_df = to_kafka_records(
        make_messages_df(spark, [make_raw_message(0, b"{}") | {"msg_key": b"s1"}])
    )
    assert values(records_df, "key", "value") == [(b"s1", b"{}")]
    assert KafkaTopic("a:1", "air").write_options()["kafka.acks"] == "all"


def test_open_topic_parses_bootstrap_servers_and_topic_from_uri():
    assert open_topic("kafka://a:1,b:2/air") == KafkaTopic("a:1,b:2", "air")
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic("kafka://a:1")
