"""Sessionize each user's orders by inactivity gap.

The stream aggregates by user and slot, a tumbling window as long as the session gap. Orders in one
slot always belong to the same session, so sessions are built by merging consecutive slots. Unlike
``session_window``, this exposes open sessions and spreads a continuously active user over many state keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import money
from orderflow.functions.times import seconds_between
from orderflow.operators.windows import DEFAULT_LATENESS, TOTAL_KEY, window_aggregate
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.streaming.runtime import (
    OrderSourceSettings,
    TableOutputSettings,
    start_upserts,
)

_SLOT_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_name string, first_order_at timestamp, "
    "last_order_at timestamp, order_count bigint, revenue double"
)


@dataclass(frozen=True, kw_only=True)
class SessionSettings(OrderSourceSettings, TableOutputSettings):
    """Settings for the sessionization stream.

    session_gap: inactivity longer than this starts a new session.
    watermark_delay: how long a slot accepts late orders after it ends.
    """

    stream_name: str = "user_sessions"
    session_gap: str = "5 minutes"
    watermark_delay: str | None = DEFAULT_LATENESS


def activity_slots(
    orders: DataFrame, gap: str, lateness: str | None = DEFAULT_LATENESS
) -> DataFrame:
    """Aggregate first and last order times and totals per non-null user and slot of length ``gap``."""
    measures = {
        "first_order_at": F.min("event_time"),
        "last_order_at": F.max("event_time"),
        "order_count": F.count("*"),
        "revenue": money.money_sum(money.finite_or_null(money.order_value())),
    }
    orders_with_user = orders.filter(F.isnotnull("user_name"))
    return window_aggregate(
        orders_with_user, ["user_name"], measures, length=gap, lateness=lateness
    )


def merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    """Return one row per session. The input has at most one row per user and slot, regardless of order volume."""
    user_window = Window.partitionBy("user_name").orderBy("window_start")
    gap_seconds = seconds_between(
        F.lag("last_order_at").over(user_window), "first_order_at"
    )
    return (
        slots.withColumn(
            "starts_visit", gap_seconds > seconds_between("window_start", "window_end")
        )
        .withColumn("visit", F.count_if("starts_visit").over(user_window))
        .groupBy("user_name", "visit")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            F.sum("order_count").alias("order_count"),
            money.finite_total(F.col("revenue")).alias("revenue"),
        )
        .drop("visit")
    )


def start_sessions(spark: SparkSession, settings: SessionSettings) -> StreamingQuery:
    """Upsert the per-user activity slots from which sessions are derived."""
    slots = activity_slots(
        settings.orders(spark), settings.session_gap, settings.watermark_delay
    )
    return start_upserts(slots, _slot_table(spark, settings.output_dir), settings)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all sessions, including those still open."""
    return merge_slots_into_sessions(_slot_table(spark, output_dir).read())


def _slot_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/activity_slots", _SLOT_SCHEMA, TOTAL_KEY)
