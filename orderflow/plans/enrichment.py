"""Streaming and batch plans that join orders to their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import instant
from orderflow.operators.enrichment import (
    DEFAULT_JOIN_BOUND,
    decode_enriched,
    enrich_orders,
)
from orderflow.plans.bounded import BoundedRun
from orderflow.plans.metrics import DEFAULT_STOP
from orderflow.sinks.batch_table import WRITE_ORDER
from orderflow.sources.tables import read_archives
from orderflow.sources.topics import FolderTopic
from orderflow.streaming import enrichment
from orderflow.streaming.enrichment import EnrichmentSettings, start_enrichment


def order_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and payment streams into the enriched topic, and return its decoded records.

    Each record pairs an order with one payment timestamped up to three minutes after it, regardless
    of status, so that consumers do not need their own join.
    """
    settings = BoundedRun(spark, data_dir, "order_enrichment").catch_up(
        start_enrichment, EnrichmentSettings
    )
    key = F.col("record_key").cast("string").alias("record_key")
    return decode_enriched(FolderTopic(spark, settings.output_topic).read(), [key])


def order_enrichment_restart(
    spark: SparkSession, data_dir: str, stop_at: str = DEFAULT_STOP
) -> DataFrame:
    """Stop the enrichment job at an arrival time and resume it; return the pairs that each run published.

    Shows that records buffered in join state still match after the restart, and that no pair is
    published twice.
    """
    run = BoundedRun(spark, data_dir, "order_enrichment_restart")
    # The number of state partitions is fixed at the first start, so size it for the input of both runs.
    full_input_settings = run.settings(EnrichmentSettings)
    num_partitions = full_input_settings.partitions(
        spark, full_input_settings.backlog(spark)
    )
    replay = run.replay(
        F.when(F.col("arrived_at") < instant(stop_at), 1).otherwise(2),
        "order_topic",
        "payment_topic",
    )

    # Spark drops late records only after a batch has run with the watermark, hence the no-data batch.
    replay.deliver(1)
    settings = run.catch_up(
        start_enrichment,
        EnrichmentSettings,
        idle_batches=True,
        state_partitions=num_partitions,
    )
    output_table = FolderTopic(spark, settings.output_topic).table
    run_no = F.when(F.col(WRITE_ORDER) <= output_table.last_write(), 1).otherwise(2)
    replay.deliver(2)
    run.catch_up(start_enrichment, EnrichmentSettings)
    enriched_df = decode_enriched(output_table.read(), [run_no.alias("run_no")])
    return enriched_df.select(
        "run_no", "order_id", "user_name", "order_time", "payment_id", "payment_status"
    )


def enrichment_backfill(
    spark: SparkSession, data_dir: str, bound: str = DEFAULT_JOIN_BOUND
) -> DataFrame:
    """Join each archived order to the archived payments that followed it within ``bound``.

    Backfills the enrichment job's output for periods that the topics no longer retain, without
    dropping late records.
    """
    return enrich_orders(*read_archives(spark, data_dir), bound)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed orders that timed out waiting for a payment.

    These orders need follow-up. An order is reported only after event time on both topics has passed
    its three-minute join bound plus the allowed lateness.
    """
    run = BoundedRun(spark, data_dir, "unpaid_orders")
    run.catch_up(
        enrichment.start_unpaid_orders,
        enrichment.UnpaidOrderSettings,
        idle_batches=True,
    )
    return enrichment.unpaid_orders_table(spark, run.folder).read().drop(WRITE_ORDER)


def stream_paid_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amounts by order minute and status in a stream that consumes the enriched topic.

    The metrics job reports the amount ordered; this reports the amount charged.
    """
    producer = BoundedRun(spark, data_dir, "order_enrichment")
    consumer = BoundedRun(spark, data_dir, "paid_revenue")
    topic = producer.settings(EnrichmentSettings).output_topic
    FolderTopic(spark, topic).create()
    settings = consumer.settings(
        enrichment.PaidRevenueSettings,
        enriched_topic=topic,
        watermark_delay=None,
        trigger_interval="50 milliseconds",
    )
    consumer_query = enrichment.start_paid_revenue(spark, settings)
    try:
        producer.catch_up(start_enrichment, EnrichmentSettings)
        consumer_query.processAllAvailable()
    finally:
        consumer_query.stop()
    totals_df = enrichment.paid_revenue_table(spark, consumer.folder).read()
    return totals_df.select(
        "window_start", "payment_status", "pair_count", "total_amount"
    )
