"""Backfill the live metrics history, totals and topics from archived events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import STORED_TYPE
from orderflow.operators import codec, constraints, enrichment
from orderflow.operators.windows import DEFAULT_WINDOW, TOTAL_KEY, order_totals
from orderflow.reports.history import current_totals
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.history import MetricsHistory, quarantine_table, with_write_time
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.sources.tables import ORDER_SCHEMA, PAYMENT_SCHEMA
from orderflow.sources.topics import TopicSettings
from orderflow.streaming.enrichment import ENRICHED_TOPIC
from orderflow.streaming.metrics import HistorySettings, read_history
from orderflow.streaming.runtime import TableOutputSettings
from orderflow.workspace import cached

_MERGED_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_name string, order_count bigint, "
    f"revenue {STORED_TYPE}, merge_action string, merge_no bigint"
)


@dataclass(frozen=True, kw_only=True)
class OrderArchiveSettings:
    """Settings for jobs that read archived orders.

    order_archive_path: Parquet table of typed orders.
    """

    order_archive_path: str

    def archived_orders(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ORDER_SCHEMA).parquet(self.order_archive_path)


@dataclass(frozen=True, kw_only=True)
class MetricsBackfillSettings(OrderArchiveSettings, TableOutputSettings):
    """Settings for a metrics history backfill. No stream may write to the same history concurrently.

    window_duration: the length of each aggregation window.
    run_id: reuse the id of an interrupted run to resume it without duplicate writes.
    """

    window_duration: str = DEFAULT_WINDOW
    run_id: str | None = None


@dataclass(frozen=True, kw_only=True)
class MergeSettings(OrderArchiveSettings, HistorySettings):
    """Settings for merging archived orders into the current totals.

    window_duration: the window length used by the metrics history.
    """

    window_duration: str = DEFAULT_WINDOW


@dataclass(frozen=True, kw_only=True)
class ArchivePublishSettings(OrderArchiveSettings, TopicSettings):
    """Settings for jobs that publish from the order and payment archives.

    payment_archive_path: Parquet table of typed payments.
    run_id: reuse the id of an interrupted run to resume it without duplicate writes to file-based sinks.
    """

    payment_archive_path: str
    run_id: str | None = None

    def archived_payments(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PAYMENT_SCHEMA).parquet(self.payment_archive_path)


@dataclass(frozen=True, kw_only=True)
class RepublishSettings(ArchivePublishSettings):
    """Settings for republishing archived events.

    orders_topic: the destination topic for orders.
    payments_topic: the destination topic for payments.
    """

    orders_topic: str
    payments_topic: str


@dataclass(frozen=True, kw_only=True)
class EnrichmentBackfillSettings(ArchivePublishSettings):
    """Settings for backfilling the enriched topic.

    join_bound: the maximum event-time delay between an order and its payment.
    output_topic: the destination topic for enriched orders.
    """

    join_bound: str = enrichment.DEFAULT_JOIN_BOUND
    output_topic: str = ENRICHED_TOPIC


def run_metrics_backfill(
    spark: SparkSession, settings: MetricsBackfillSettings
) -> None:
    """Append the window totals of archived orders to a metrics history."""
    backfill_history(
        settings.archived_orders(spark),
        settings.output_dir,
        settings.window_duration,
        settings.run_id,
    )


def run_merge(spark: SparkSession, settings: MergeSettings) -> DataFrame:
    """Upsert totals from archived orders into the current totals and return row counts per merge action."""
    initialize_current_totals(read_history(spark, settings), settings.output_dir)
    merged = merge_backfill(
        settings.archived_orders(spark), settings.output_dir, settings.window_duration
    )
    return merged.groupBy("merge_action").count()


def run_republication(spark: SparkSession, settings: RepublishSettings) -> None:
    """Republish archived events as keyed JSON with their original timestamps so the streams can reprocess them."""
    for topic, records in (
        (settings.orders_topic, codec.encode_orders(settings.archived_orders(spark))),
        (
            settings.payments_topic,
            codec.encode_payments(settings.archived_payments(spark)),
        ),
    ):
        settings.topic(spark, topic).publish(records, settings.run_id)


def run_enrichment_backfill(
    spark: SparkSession, settings: EnrichmentBackfillSettings
) -> None:
    """Join archived orders and payments in a stateless batch job and publish the enriched orders."""
    orders = settings.archived_orders(spark)
    payments = settings.archived_payments(spark)
    enriched = enrichment.enrich_orders(orders, payments, settings.join_bound)
    settings.topic(spark, settings.output_topic).publish(
        enrichment.encode_enriched(enriched), settings.run_id
    )


def backfill_history(
    orders: DataFrame,
    output_dir: str,
    window: str = DEFAULT_WINDOW,
    run_id: str | None = None,
) -> MetricsHistory:
    """Append totals from archived orders to a metrics history, quarantining those that violate its constraints."""
    history = MetricsHistory(orders.sparkSession, output_dir)
    with cached(order_totals(orders, window)) as totals:
        history.append(totals, run_id)
    return history


def merged_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the current totals table, which records the latest merge number and action for each row."""
    return KeyedTable(spark, f"{output_dir}/merged/totals", _MERGED_SCHEMA, TOTAL_KEY)


def merge_quarantine_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the quarantine table of recomputed totals rejected by each merge."""
    return quarantine_table(spark, f"{output_dir}/merged")


def initialize_current_totals(history: DataFrame, output_dir: str) -> None:
    """Seed the target table of :func:`merge_backfill` from a metrics history, unless it is already populated."""
    table = merged_totals_table(history.sparkSession, output_dir).create()
    if table.version() == 0:
        table.upsert(
            current_totals(history).withColumns(
                {"merge_action": F.lit("kept"), "merge_no": F.lit(1)}
            )
        )


def merge_backfill(
    orders: DataFrame, output_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Merge totals recomputed from ``orders`` into the stored totals and return the full table.

    ``merge_action`` gives each row's outcome in this merge: inserted, updated, unchanged or kept.
    The merge is a single atomic upsert. An interrupted merge is superseded by the next run.
    """
    spark = orders.sparkSession
    table = merged_totals_table(spark, output_dir).create()
    merge_no = table.version() + 1
    write_token = f"merge-{merge_no}"
    metrics = F.struct("order_count", "revenue")
    existing_totals = table.read().select(*TOTAL_KEY, metrics.alias("before"))
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(metrics == F.col("before"), "unchanged")
        .otherwise("updated")
    )

    with cached(order_totals(orders, window)) as totals:
        valid_totals, rejected_totals = constraints.split(totals)
        merge_quarantine_table(spark, output_dir).append(
            with_write_time(rejected_totals), write_token
        )
        merged = valid_totals.join(existing_totals, list(TOTAL_KEY), "left")
        table.upsert(
            merged.withColumns({"merge_action": action, "merge_no": F.lit(merge_no)}),
            write_token,
        )

    last_action = F.when(
        F.col("merge_no") == merge_no, F.col("merge_action")
    ).otherwise("kept")
    return table.read().select(
        *TOTAL_KEY, "order_count", "revenue", last_action.alias("merge_action")
    )
