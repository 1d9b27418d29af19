"""Maintain each order's current payment status, regardless of the order in which events arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.streaming.first_seen import aggregate_with_new_flag
from orderflow.streaming.runtime import (
    OrderSourceSettings,
    PaymentSourceSettings,
    TableOutputSettings,
    start_upserts,
)

STATUS_SCHEMA = (
    "order_id string, ordered_at timestamp, attempts bigint, last_status string, "
    "last_payment_at timestamp, order_state string"
)

# Spark rejects chained aggregations in update mode because the second receives re-emitted rows
# and may drop them as late. This query has no watermark, and reprocessing a row is idempotent.
_CHAINED_AGGREGATES_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


@dataclass(frozen=True, kw_only=True)
class OrderStatusSettings(
    OrderSourceSettings, PaymentSourceSettings, TableOutputSettings
):
    """Settings for the order status stream."""

    stream_name: str = "order_status"


def order_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the status table, with one row per order ID seen in either topic."""
    return KeyedTable(spark, f"{output_dir}/order_status", STATUS_SCHEMA, ["order_id"])


def order_states(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the status of each order ID in either input. ``payments`` must include ``POSITION_COLUMNS``.

    Attempts are counted exactly without storing all of an order's payment IDs in one state value:
    the first aggregation deduplicates attempts, and each counts only in the batch where it first appears.
    """
    attempts = aggregate_with_new_flag(
        payments.filter(F.isnotnull("order_id")),
        ["order_id", "payment_id"],
        last_payment=F.max(F.struct("event_time", *POSITION_COLUMNS, "status")),
        is_paid=F.bool_or(F.col("status") == "success"),
    )
    order_state = (
        F.when(F.isnull("ordered_at"), "orphan")
        .when(F.col("attempts") == 0, "unpaid")
        .when(F.col("is_paid"), "paid")
        .otherwise("open")
    )
    order_times = orders.select("order_id", F.col("event_time").alias("ordered_at"))
    # Keep attempts on the left of the union. The orders side is pruned in a batch with no orders,
    # and Spark cannot cache a sorted batch if the union's first input has been pruned.
    return (
        attempts.unionByName(order_times, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            F.count_if("is_new").alias("attempts"),
            F.max("last_payment").alias("last_payment"),
            F.bool_or("is_paid").alias("is_paid"),
        )
        .select(
            "order_id",
            "ordered_at",
            "attempts",
            F.col("last_payment.status").alias("last_status"),
            F.col("last_payment.event_time").alias("last_payment_at"),
            order_state.alias("order_state"),
        )
    )


def start_order_status(
    spark: SparkSession, settings: OrderStatusSettings
) -> StreamingQuery:
    """Upsert the status (orphan, unpaid, open or paid) of each order updated in a batch."""
    states = order_states(
        settings.orders(spark), settings.payments(spark, *POSITION_COLUMNS)
    )
    return start_upserts(
        states,
        order_status_table(spark, settings.output_dir),
        settings,
        _CHAINED_AGGREGATES_CONF,
    )
