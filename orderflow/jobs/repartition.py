"""Copy the orders and payments topics to new topics with more partitions, co-partitioned by order id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.operators import codec, ordered
from orderflow.sinks.batch_table import WRITE_ORDER, BatchTable
from orderflow.sources.topics import FolderTopic, TopicSettings, combine
from orderflow.streaming.runtime import TableOutputSettings

_ID_FIELD_BY_TOPIC = {"orders": "order_id", "payments": "payment_id"}
_POSITION_MAP_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, new_partition bigint, new_offset bigint, "
    "is_rekeyed boolean"
)
_IDEMPOTENCY_TOKEN = "repartition"


@dataclass(frozen=True, kw_only=True)
class RepartitionSettings(TopicSettings, TableOutputSettings):
    """Settings for repartitioning both topics. Each migration needs its own ``output_dir``.

    orders_topic: the source topic of raw order records; it is not modified.
    payments_topic: the source topic of raw payment records; it is not modified.
    new_orders_topic: the destination directory for orders.
    new_payments_topic: the destination directory for payments.
    new_partitions: the target partition count; defaults to twice the number the source topics use.
    """

    orders_topic: str = "orders"
    payments_topic: str = "payments"
    new_orders_topic: str
    new_payments_topic: str
    new_partitions: int | None = None

    def new_topics(self, spark: SparkSession) -> dict[str, FolderTopic]:
        topics = {"orders": self.new_orders_topic, "payments": self.new_payments_topic}
        if not all("/" in topic for topic in topics.values()):
            raise ValueError(
                "the new topics must be folders, since brokers choose their own offsets"
            )
        return {name: FolderTopic(spark, topic) for name, topic in topics.items()}


def position_map(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each record's old and new partition and offset, for migrating consumer offsets."""
    return _position_map_table(spark, output_dir).read().drop(WRITE_ORDER)


def repartition_topics(spark: SparkSession, settings: RepartitionSettings) -> None:
    """Copy both topics in arrival order, keyed by order id and partitioned by its CRC-32, and write a position map.

    A record with no order id keeps its key; if that is null, it is routed by its source partition. The
    position map is written last and acts as a completion marker, so rerunning a finished job is a no-op.
    """
    new_topics = settings.new_topics(spark)
    positions = _position_map_table(spark, settings.output_dir)
    if positions.holds(_IDEMPOTENCY_TOKEN):
        return
    source_topics = {
        "orders": settings.orders_topic,
        "payments": settings.payments_topic,
    }
    source_dfs = {
        name: settings.topic(spark, topic).read()
        for name, topic in source_topics.items()
    }
    num_partitions = settings.new_partitions or max(
        1, 2 * combine(source_dfs).select("partition_id").distinct().count()
    )
    records = combine(
        {name: _with_new_key(df, name) for name, df in source_dfs.items()}
    )
    partition_hash = F.coalesce(F.crc32("new_key"), "partition_id")
    records = records.withColumn(
        "new_partition", F.pmod(partition_hash, F.lit(num_partitions))
    )
    with_offsets = ordered.apply_windows_in_blocks(
        records,
        ["topic", "new_partition"],
        ["arrived_at", *codec.POSITION_COLUMNS],
        {"place": ordered.row_number()},
    ).withColumn("new_offset", F.col("place") - 1)

    target_columns = {
        "record_key": F.col("new_key"),
        "partition_id": F.col("new_partition"),
        "record_offset": F.col("new_offset"),
    }
    for name, topic in new_topics.items():
        topic.publish(
            with_offsets.filter(F.col("topic") == name).withColumns(target_columns),
            _IDEMPOTENCY_TOKEN,
        )
    positions.append(
        with_offsets.withColumn(
            "is_rekeyed", ~F.col("new_key").eqNullSafe(F.col("record_key"))
        ),
        _IDEMPOTENCY_TOKEN,
    )


def _with_new_key(records: DataFrame, topic: str) -> DataFrame:
    decoded = codec.try_decode(
        records,
        contracts.BY_TOPIC[topic].reader_schema,
        _ID_FIELD_BY_TOPIC[topic],
        records.columns,
    )
    order_id = F.when(F.col("is_kept"), F.col("order_id").cast("binary"))
    return decoded.select(
        *records.columns, F.coalesce(order_id, "record_key").alias("new_key")
    )


def _position_map_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/position_map", _POSITION_MAP_SCHEMA)
