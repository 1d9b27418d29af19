"""Jobs built on the stream-stream join of orders and payments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import money
from orderflow.operators import enrichment
from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.operators.windows import DEFAULT_WINDOW, window_aggregate
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.fan_out import fan_out
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.sources.tables import POSITIONED_ORDER_SCHEMA
from orderflow.streaming.health import observe_replication_factor
from orderflow.streaming.runtime import (
    AVAILABLE_NOW,
    OrderSourceSettings,
    PaymentSourceSettings,
    StreamSettings,
    TableOutputSettings,
    start_stream,
    start_upserts,
)

ENRICHED_TOPIC = "orders-enriched"


@dataclass(frozen=True, kw_only=True)
class JoinSettings(OrderSourceSettings, PaymentSourceSettings):
    """Settings for a stream that joins orders to payments.

    join_bound: the maximum event-time delay between an order and its payment.
    join_lateness: how far a record may lag behind the slower topic and still be joined.
    join_pieces: the number of salt buckets per order id; state grows proportionally. Fixed after the first run.
    """

    join_bound: str = enrichment.DEFAULT_JOIN_BOUND
    join_lateness: str = enrichment.DEFAULT_LATENESS
    join_pieces: int = enrichment.DEFAULT_SALT_BUCKETS

    def sides(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return orders and payments with their offsets, so that salting can spread even exact duplicates."""
        payments = self.payments(spark, "record_offset").withColumnRenamed(
            "record_offset", "payment_offset"
        )
        orders = self.orders(spark, *POSITION_COLUMNS)
        return (
            observe_replication_factor(orders, self.join_pieces)
            if self.health_dir
            else orders
        ), payments

    def backlog(self, spark: SparkSession) -> int:
        """Return the combined topic backlog, since the join buffers every record of a batch in state.

        A long-running stream returns 0 so that it is sized for its smaller steady-state batches.
        """
        if self.trigger_interval != AVAILABLE_NOW:
            return 0
        return sum(
            self.topic(spark, name).backlog() or 0
            for name in (self.orders_topic, self.payments_topic)
        )


@dataclass(frozen=True, kw_only=True)
class EnrichmentSettings(JoinSettings):
    """Settings for the enrichment job.

    output_topic: the destination topic for joined order-payment records.
    """

    stream_name: str = "order_enrichment"
    output_topic: str = ENRICHED_TOPIC


@dataclass(frozen=True, kw_only=True)
class UnpaidOrderSettings(JoinSettings, TableOutputSettings):
    """Settings for the unpaid orders report."""

    stream_name: str = "unpaid_orders"


@dataclass(frozen=True, kw_only=True)
class PaidRevenueSettings(StreamSettings, TableOutputSettings):
    """Settings for the paid revenue stream, which consumes enriched records.

    enriched_topic: the output topic of the enrichment job.
    window_duration: the length of each order-time window.
    watermark_delay: must exceed join_bound plus join_lateness; "none" keeps windows open indefinitely.
    """

    stream_name: str = "paid_revenue"
    enriched_topic: str = ENRICHED_TOPIC
    window_duration: str = DEFAULT_WINDOW
    watermark_delay: str | None = "10 minutes"


def start_enrichment(
    spark: SparkSession, settings: EnrichmentSettings
) -> StreamingQuery:
    """Join orders to payments within the join bound and publish each match as JSON keyed by order id.

    A match is emitted as soon as both records arrive. Records that can no longer match are evicted
    from state: orders after ``join_bound`` plus ``join_lateness``, payments after ``join_lateness``.
    """
    orders, payments = settings.sides(spark)
    enriched_orders = enrichment.enrich_orders(
        orders,
        payments,
        settings.join_bound,
        settings.join_lateness,
        settings.join_pieces,
    )
    writer = settings.topic(spark, settings.output_topic).stream_writer(
        enrichment.encode_enriched(enriched_orders)
    )
    return start_stream(spark, writer, settings, "append")


def unpaid_orders_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of orders with no payment within the join bound."""
    return BatchTable(spark, f"{output_dir}/unpaid_orders", POSITIONED_ORDER_SCHEMA)


def start_unpaid_orders(
    spark: SparkSession, settings: UnpaidOrderSettings
) -> StreamingQuery:
    """Report orders with no payment within the join bound, once both topics' watermarks have passed it."""
    table = unpaid_orders_table(spark, settings.output_dir).create()
    salt_buckets = settings.join_pieces
    unpaid_per_salt = enrichment.find_unpaid_orders_per_salt(
        *settings.sides(spark),
        settings.join_bound,
        settings.join_lateness,
        salt_buckets,
    )
    writer = fan_out(
        unpaid_per_salt,
        lambda batch: table.append(
            enrichment.filter_unpaid_across_salts(batch.rows, salt_buckets), batch.token
        ),
    )
    return start_stream(spark, writer, settings, "append")


def paid_revenue_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of joined record counts and total amounts per order-time window and payment status."""
    schema = "window_start timestamp, payment_status string, pair_count bigint, total_amount double"
    return KeyedTable(
        spark, f"{output_dir}/paid_revenue", schema, ["window_start", "payment_status"]
    )


def start_paid_revenue(
    spark: SparkSession, settings: PaidRevenueSettings
) -> StreamingQuery:
    """Upsert payment totals per order-time window and payment status from the enriched topic."""
    totals = window_aggregate(
        enrichment.decode_enriched(
            settings.topic(spark, settings.enriched_topic).read_stream()
        ),
        ["payment_status"],
        {
            "pair_count": F.count("*"),
            "total_amount": money.finite_total(F.col("amount")),
        },
        length=settings.window_duration,
        lateness=settings.watermark_delay,
        time="order_time",
    )
    return start_upserts(
        totals, paid_revenue_table(spark, settings.output_dir), settings
    )
