"""Topics of keyed records, backed by Kafka or a directory of Parquet files.

Both backends share the same record schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.fan_out import fan_out
from orderflow.sources.parquet import stream_files
from orderflow.workspace import session_conf, shuffle_partitions

RECORD_SCHEMA = (
    "record_key binary, record_value binary, topic string, partition_id bigint, record_offset bigint, "
    "record_time timestamp, time_type int, arrived_at timestamp"
)

# Spark's Kafka writer cannot set a record's timestamp, so the event time is sent in a header.
TIME_HEADER = "record_time_micros"
_SET_BY_SENDER = 0
# Only the V2 Parquet source can push a count down to the file footers. The default V1 source scans every row.
_FOOTER_COUNT_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Topic(Protocol):
    """Common topic interface. Writers must supply ``record_key``, ``record_value`` and ``record_time``."""

    def create(self) -> Topic:
        """Initialize the topic so that consumers can start before anything is published."""

    def read(self) -> DataFrame:
        """Read all retained records."""

    def read_stream(self) -> DataFrame:
        """Stream records, starting from the earliest unless resuming from a checkpoint."""

    def backlog(self) -> int | None:
        """Return the record count of a new stream's first batch, or None if unknown without a scan."""

    def publish(self, records: DataFrame, token: str | None = None) -> None:
        """Append a batch of records. ``token`` is an idempotency key that identifies retried writes."""

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of records to the topic."""


class FolderTopic:
    """A topic backed by Parquet files. Writes are exactly-once."""

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._max_files = max_files_per_trigger
        self.name = self._path.rpartition("/")[2]
        self.table = BatchTable(spark, self._path, RECORD_SCHEMA)

    def create(self) -> FolderTopic:
        self.table.create()
        return self

    def read(self) -> DataFrame:
        return self._spark.read.schema(RECORD_SCHEMA).parquet(
            self._path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Stream records, skipping files deleted by retention, as with expired Kafka offsets."""
        return stream_files(
            self._spark,
            self._path,
            RECORD_SCHEMA,
            self._max_files,
            ignoreMissingFiles=True,
        )

    def backlog(self) -> int | None:
        """Count records from Parquet footers. Return None if rate-limited, as a batch may not read every file."""
        if self._max_files:
            return None
        reader = self._spark.read.schema(RECORD_SCHEMA).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        with session_conf(self._spark, _FOOTER_COUNT_CONF):
            return reader.parquet(self._path).count()

    def publish(self, records: DataFrame, token: str | None = None) -> None:
        """Append records, using defaults only for missing columns. Offsets are not assigned."""
        self.table.append(with_record_defaults(records, F.lit(self.name)), token)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        self.create()
        return fan_out(records, lambda batch: self.publish(batch.rows, batch.token))


class KafkaTopic:
    """A topic backed by Kafka. Writes are at-least-once. Requires Spark's Kafka connector."""

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        connection_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.write_options = {**connection_options, "topic": name}
        self.read_options = {
            "startingOffsets": "earliest",
            # Offsets lost to retention are skipped; the offset gap report shows them.
            "failOnDataLoss": "false",
            # Offset ranges are split by size, so a hot partition is read by multiple tasks.
            "minPartitions": str(shuffle_partitions(spark)),
            **connection_options,
            "subscribe": name,
            "includeHeaders": "true",
        }

    def create(self) -> KafkaTopic:
        """No-op: Kafka topics are created by administrators, who choose the partition count."""
        return self

    def read(self) -> DataFrame:
        messages = (
            self._spark.read.format(self.FORMAT)
            .options(**self.read_options)
            .load(startingOffsets="earliest")
        )
        return from_kafka(messages, arrived_at=F.col("timestamp"))

    def read_stream(self) -> DataFrame:
        messages = (
            self._spark.readStream.format(self.FORMAT)
            .options(**self.read_options)
            .load()
        )
        return from_kafka(messages, arrived_at=F.current_timestamp())

    def backlog(self) -> int | None:
        """Return None, since the connector cannot count records without fetching them."""
        return None

    def publish(self, records: DataFrame, token: str | None = None) -> None:
        to_kafka(records).write.format(self.FORMAT).options(**self.write_options).mode(
            "append"
        ).save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format(self.FORMAT)
            .options(**self.write_options)
        )


def with_record_defaults(records: DataFrame, topic: Column) -> DataFrame:
    """Add default values for any missing record metadata columns."""
    defaults = {
        "topic": topic,
        "partition_id": F.lit(0).cast("bigint"),
        "record_offset": F.lit(None).cast("bigint"),
        "time_type": F.lit(_SET_BY_SENDER),
        "arrived_at": F.current_timestamp(),
    }
    return records.withColumns(
        {name: value for name, value in defaults.items() if name not in records.columns}
    )


def from_kafka(messages: DataFrame, arrived_at: Column) -> DataFrame:
    """Convert Kafka source rows to records, using the message timestamp if there is no valid time header."""
    time_header = F.get(
        F.filter("headers", lambda header: header["key"] == TIME_HEADER), 0
    )
    event_time = F.timestamp_micros(
        time_header["value"].cast("string").try_cast("bigint")
    )
    return messages.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.coalesce(event_time, "timestamp").alias("record_time"),
        F.col("timestampType").alias("time_type"),
        arrived_at.alias("arrived_at"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows. The producer partitions them by key."""
    encoded_time = F.unix_micros("record_time").cast("string").cast("binary")
    return records.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        F.array(
            F.struct(F.lit(TIME_HEADER).alias("key"), encoded_time.alias("value"))
        ).alias("headers"),
    )


def combine(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, setting ``topic`` to each one's key in ``topics``."""
    combined_df, *remaining_dfs = (
        df.withColumn("topic", F.lit(name)) for name, df in topics.items()
    )
    for topic_df in remaining_dfs:
        combined_df = combined_df.unionByName(topic_df)
    return combined_df


@dataclass(frozen=True, kw_only=True)
class TopicSettings:
    """Topic settings. A topic name containing a slash is a directory; any other is a Kafka topic.

    bootstrap_servers: comma-separated Kafka brokers as host:port.
    broker_options: a JSON object of additional connector options, such as maxOffsetsPerTrigger or minPartitions.
    max_files_per_trigger: rate limit for folder topics.
    """

    bootstrap_servers: str | None = None
    broker_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_files_per_trigger: int | None = None

    def topic(self, spark: SparkSession, name: str) -> Topic:
        if "/" in name:
            return FolderTopic(spark, name, self.max_files_per_trigger)
        if not self.bootstrap_servers:
            raise ValueError(
                f"{name!r} names a broker topic, but bootstrap_servers is not set"
            )
        return KafkaTopic(spark, self.bootstrap_servers, name, self.broker_options)
