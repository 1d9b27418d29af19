import pytest
from pyspark.sql import functions as F

from orderflow.sources.replay import Replay, arrival_slot
from orderflow.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    TopicSettings,
    from_kafka,
    to_kafka,
)
from tests.samples import at, multiset, bag_of, create_dataframe, record, collect_rows

# Placeholder address; the tests never connect to it.
BROKERS = "broker.invalid:9092"


def test_folder_topic_publish_fills_missing_columns_and_is_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/orders/").create()
    assert topic.read().isEmpty()
    records = create_dataframe(
        spark,
        "record_key binary, record_value binary, record_time timestamp",
        [(None, b"\xff", at(1))],
    )
    for _ in range(2):
        topic.publish(records, "first")
    assert collect_rows(topic.read(), *records.columns, "topic") == [
        (None, b"\xff", at(1), "orders")
    ]


def test_replay_batches_records_by_arrival_time_across_topics(spark, tmp_path):
    arrival_times = {"orders": [25, 0, 9.999], "payments": [10, 20]}
    topics = {
        name: create_dataframe(
            spark, RECORD_SCHEMA, [record("{}", arrived=seconds) for seconds in times]
        )
        for name, times in arrival_times.items()
    }
    replay = Replay(spark, str(tmp_path), topics, arrival_slot("10 seconds"))
    cumulative_counts = [
        [FolderTopic(spark, replay.topic(name)).read().count() for name in topics]
        for _ in replay.deliveries()
    ]
    assert cumulative_counts == [[2, 0], [2, 1], [3, 2]]
    assert bag_of(FolderTopic(spark, replay.topic("orders")).read()) == bag_of(
        topics["orders"]
    )


def test_topic_settings_resolve_folder_or_kafka_topic(spark, tmp_path):
    assert isinstance(TopicSettings().topic(spark, str(tmp_path)), FolderTopic)
    assert isinstance(
        TopicSettings(bootstrap_servers=BROKERS).topic(spark, "orders"), KafkaTopic
    )
    with pytest.raises(ValueError, match="bootstrap_servers"):
        TopicSettings().topic(spark, "orders")


def test_kafka_topic_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    topic = KafkaTopic(spark, BROKERS, "orders", {"maxOffsetsPerTrigger": "500"})
    assert topic.read_options == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "8",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options["topic"] == "orders"


def test_event_time_round_trips_through_kafka_header(spark):
    with_header = to_kafka(
        create_dataframe(
            spark, RECORD_SCHEMA, [record("ours", seconds=0.000001, key=b"k")]
        )
    )
    without_header = create_dataframe(
        spark, "key binary, value binary", [(None, b"foreign")]
    )
    kafka_metadata = {
        "topic": "orders",
        "partition": 2,
        "offset": 7,
        "timestamp": at(60),
        "timestampType": 0,
    }
    messages = with_header.unionByName(without_header, allowMissingColumns=True)
    received = from_kafka(
        messages.withColumns(
            {name: F.lit(value) for name, value in kafka_metadata.items()}
        ),
        F.lit(at(61)),
    )
    assert received.columns == create_dataframe(spark, RECORD_SCHEMA, []).columns
    assert bag_of(received, "record_key", "record_value", "record_time") == multiset(
        (b"k", b"ours", at(0.000001)), (None, b"foreign", at(60))
    )
