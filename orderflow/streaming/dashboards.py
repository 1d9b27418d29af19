"""Streaming aggregations for live dashboards: top items, distinct buyers and payment failures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import money
from orderflow.functions.sketches import distinct_sketch
from orderflow.operators.ranking import top_n_per_key
from orderflow.operators.windows import DEFAULT_LATENESS, window_aggregate
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.streaming.metrics import WindowSettings
from orderflow.streaming.runtime import (
    PaymentSourceSettings,
    TableOutputSettings,
    start_upserts,
)


@dataclass(frozen=True, kw_only=True)
class ItemTotalsSettings(WindowSettings):
    """Settings for the per-item totals stream."""

    stream_name: str = "item_totals"
    window_duration: str = "5 minutes"


@dataclass(frozen=True, kw_only=True)
class BuyerEstimateSettings(WindowSettings):
    """Settings for the distinct buyer estimates stream."""

    stream_name: str = "buyer_estimates"
    window_duration: str = "5 minutes"


@dataclass(frozen=True, kw_only=True)
class FailureRateSettings(PaymentSourceSettings, TableOutputSettings):
    """Settings for the payment failure monitor.

    window_duration: the length of the window over which the failure rate is computed.
    window_slide: the interval between the starts of consecutive windows.
    watermark_delay: how long after its end a window still accepts late payments.
    """

    stream_name: str = "payment_failures"
    window_duration: str = "5 minutes"
    window_slide: str = "1 minute"
    watermark_delay: str | None = DEFAULT_LATENESS


def start_item_totals(
    spark: SparkSession, settings: ItemTotalsSettings
) -> StreamingQuery:
    """Upsert order counts and revenue per window and item, for use by :func:`top_items`."""
    totals = window_aggregate(
        settings.orders(spark).filter(F.isnotnull("item")),
        ["item"],
        {
            "order_count": F.count("*"),
            "revenue": money.finite_total(money.order_value()),
        },
        length=settings.window_duration,
        lateness=settings.watermark_delay,
    )
    return start_upserts(
        totals, _item_totals_table(spark, settings.output_dir), settings
    )


def top_items(spark: SparkSession, output_dir: str, places: int = 5) -> DataFrame:
    """Return the most ordered items in each window, including windows that are still open."""
    totals = _item_totals_table(spark, output_dir).read()
    ranked = top_n_per_key(
        totals, ["window_start"], [F.desc("order_count"), "item"], places
    )
    return ranked.select("window_start", "place", "item", "order_count", "revenue")


def buyer_estimates_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of exact order counts and approximate distinct buyer and order id counts per window."""
    schema = "window_start timestamp, order_count bigint, buyers bigint, distinct_orders bigint"
    return KeyedTable(spark, f"{output_dir}/buyer_estimates", schema, ["window_start"])


def start_buyer_estimates(
    spark: SparkSession, settings: BuyerEstimateSettings
) -> StreamingQuery:
    """Estimate distinct buyers and orders per window using two fixed-size HyperLogLog sketches."""
    aggregations = {
        "order_count": F.count("*"),
        "buyers": F.hll_sketch_estimate(distinct_sketch("user_name")),
        "distinct_orders": F.hll_sketch_estimate(distinct_sketch("order_id")),
    }
    estimates = window_aggregate(
        settings.orders(spark),
        [],
        aggregations,
        length=settings.window_duration,
        lateness=settings.watermark_delay,
    )
    return start_upserts(
        estimates, buyer_estimates_table(spark, settings.output_dir), settings
    )


def start_failure_rates(
    spark: SparkSession, settings: FailureRateSettings
) -> StreamingQuery:
    """Upsert payment and failure counts per sliding window, for use by :func:`failure_alerts`."""
    counts = window_aggregate(
        settings.payments(spark),
        [],
        {
            "payment_count": F.count("*"),
            "failed_count": F.count_if(F.col("status") == "failed"),
        },
        length=settings.window_duration,
        slide=settings.window_slide,
        lateness=settings.watermark_delay,
    )
    return start_upserts(
        counts, _failure_counts_table(spark, settings.output_dir), settings
    )


def failure_alerts(
    spark: SparkSession, output_dir: str, max_rate: float = 0.2, min_payments: int = 10
) -> DataFrame:
    """Return windows with at least ``min_payments`` payments and a failure rate above ``max_rate``.

    The default threshold is twice the typical failure rate of 0.1.
    """
    return (
        _failure_counts_table(spark, output_dir)
        .read()
        .select("window_start", "window_end", "payment_count", "failed_count")
        .withColumn("failure_rate", F.col("failed_count") / F.col("payment_count"))
        .filter(
            (F.col("payment_count") >= min_payments)
            & (F.col("failure_rate") > max_rate)
        )
    )


def _item_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "window_start timestamp, item string, order_count bigint, revenue double"
    return KeyedTable(
        spark, f"{output_dir}/item_totals", schema, ["window_start", "item"]
    )


def _failure_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "window_start timestamp, window_end timestamp, payment_count bigint, failed_count bigint"
    return KeyedTable(spark, f"{output_dir}/failure_counts", schema, ["window_start"])
