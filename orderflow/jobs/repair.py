"""Backfill records missing from the enriched topic after the enrichment job loses its checkpoint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import window_start
from orderflow.operators import codec, enrichment
from orderflow.sources.topics import TopicSettings
from orderflow.streaming.enrichment import ENRICHED_TOPIC
from orderflow.workspace import materialize

_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True, kw_only=True)
class RepairSettings(TopicSettings):
    """Settings for repairing the enriched topic. The enrichment job must not run concurrently.

    orders_topic: the topic of raw order records.
    payments_topic: the topic of raw payment records.
    output_topic: the topic that should contain all joined order-payment pairs.
    join_bound: the maximum event-time delay between an order and its payment.
    """

    orders_topic: str = "orders"
    payments_topic: str = "payments"
    output_topic: str = ENRICHED_TOPIC
    join_bound: str = enrichment.DEFAULT_JOIN_BOUND


def repair_enriched_topic(spark: SparkSession, settings: RepairSettings) -> None:
    """Join the retained orders and payments and publish only the pairs missing from the enriched topic.

    Duplicates are preserved: a record expected three times but present once is published twice.
    Progress is derived from the topic alone, so a repair is idempotent and safe to interrupt.
    """
    # The join scans each side twice, so materialize the parsed payloads first.
    orders = materialize(
        codec.decode_orders(settings.topic(spark, settings.orders_topic).read()),
        "orders",
    )
    payments = materialize(
        codec.decode_payments(settings.topic(spark, settings.payments_topic).read()),
        "payments",
    )
    expected = enrichment.enrich_orders(orders, payments, settings.join_bound)
    output_topic = settings.topic(spark, settings.output_topic).create()
    missing = _find_missing_rows(
        expected.withColumn("order_time", window_start("order_time", "1 millisecond")),
        enrichment.decode_enriched(output_topic.read()),
    )
    output_topic.publish(enrichment.encode_enriched(missing))


def _find_missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute ``expected.exceptAll(actual)``, spreading heavily duplicated rows across tasks to avoid skew."""
    missing_counts = (
        expected.withColumn("owed", F.lit(1))
        .unionByName(actual.withColumn("owed", F.lit(-1)))
        .groupBy(*expected.columns)
        .agg(F.sum("owed").alias("owed"))
        .filter(F.col("owed") > 0)
    )
    chunks = missing_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "owed", F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("first") + _COPIES_PER_CHUNK - 1, "owed")
    copies = chunks.repartition(*chunks.columns).withColumn(
        "copy", F.explode(F.sequence("first", chunk_end))
    )
    return copies.select(*expected.columns)
