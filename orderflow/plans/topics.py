"""Plans that decode and audit the retained topic records and use them for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs.compaction import compact_topic
from orderflow.operators import codec
from orderflow.reports import capacity, lateness, topics
from orderflow.sources.tables import read_table, read_topics
from orderflow.sources.topics import combine
from orderflow.workspace import scratch_folder


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic into typed rows using permissive parsing.

    These are the orders that every stream consumes: JSON objects with an order id. A field of the
    wrong type becomes null without affecting other fields.
    """
    return codec.decode_orders(
        read_table(spark, data_dir, "order_topic"), codec.POSITION_COLUMNS
    )


def decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payment topic into typed rows using permissive parsing.

    A payment id is required. Payments with a missing order id or an unknown status are retained.
    """
    return codec.decode_payments(
        read_table(spark, data_dir, "payment_topic"), codec.POSITION_COLUMNS
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of records and bytes across the partitions of both topics.

    Skew indicates a poor partition key or a producer that sends unkeyed records.
    """
    return topics.partition_load(combine(read_topics(spark, data_dir)))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in both topics, which the streams skip.

    Each gap includes the timestamps of the adjacent records, for planning a backfill.
    """
    return topics.offset_gaps(combine(read_topics(spark, data_dir)))


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incorrect record keys, and payments not co-partitioned with their order.

    Spark is unaffected because it reshuffles, but such records break compaction and consumers that
    rely on per-partition ordering.
    """
    records = read_topics(spark, data_dir)
    return topics.key_audit(records["orders"], records["payments"])


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in both topics.

    Readers silently ignore new fields and null out values of the wrong type, so use this to detect
    schema drift and see when it began.
    """
    return topics.field_profile(combine(read_topics(spark, data_dir)))


def contract_reader_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order records by how the contract, the reader and the metrics table handle them.

    The three are inconsistent: a quantity of 2.0 is valid but is read as null, and a long name is
    valid but cannot be stored.
    """
    return topics.reader_gaps(read_table(spark, data_dir, "order_topic"))


def topic_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the latest payment record per key and return its record metadata.

    A new consumer can bootstrap from the snapshot instead of the full topic. The record with the
    highest offset is kept, and a tombstone (null value) deletes its key.
    """
    folder = output_dir or scratch_folder(spark, "topic-snapshot")
    snapshot = compact_topic(read_table(spark, data_dir, "payment_topic"), folder)
    value_bytes = F.length("record_value").cast("bigint").alias("value_bytes")
    return snapshot.select(
        *codec.POSITION_COLUMNS, "record_time", value_bytes, "superseded"
    )


def metrics_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running totals emitted by ten-second micro-batches over the order topic.

    A single batch job reproduces hours of streaming output. Use it to restore a history or to
    estimate the write load on the history table.
    """
    return lateness.revision_log(
        codec.decode_orders(read_table(spark, data_dir, "order_topic"), ["arrived_at"])
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue that each watermark delay would drop from the order topic.

    Use this to tune the metrics job's ``watermark_delay``: a longer delay drops less data but keeps
    windows open longer.
    """
    return lateness.lateness_tradeoff(
        codec.decode_orders(read_table(spark, data_dir, "order_topic"), ["arrived_at"])
    )


def join_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order-payment pairs that the enrichment job would drop at each watermark delay.

    Use this to tune ``join_lateness``, which trades dropped pairs against state size.
    """
    records = read_topics(spark, data_dir)
    extra_columns = ["arrived_at"]
    return lateness.join_lateness_tradeoff(
        codec.decode_orders(records["orders"], extra_columns),
        codec.decode_payments(records["payments"], extra_columns),
    )


def rate_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog and delay that each batch size limit would cause on both topics.

    Use this to choose a rate limit or cluster size that can handle peak traffic. Limits are
    multiples of the mean arrival rate.
    """
    return capacity.rate_limit_tradeoff(combine(read_topics(spark, data_dir)))


def join_state_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the enrichment job's join state at each minute of both topics.

    Use the peak to size the state store. Orders are buffered for five minutes and payments for two,
    whether or not they have matched.
    """
    records = read_topics(spark, data_dir)
    return capacity.estimate_join_state(records["orders"], records["payments"])
