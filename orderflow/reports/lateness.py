"""Simulate what the streams emit and drop under a watermark, using retained records.

All inputs must have an ``arrived_at`` column, and a batch is an epoch-aligned interval of it. Each
batch's watermark is derived from the event times of all earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import SECOND, micros, window_start
from orderflow.operators.choices import compare_setting_values, sum_or_zero
from orderflow.operators.enrichment import DEFAULT_JOIN_BOUND
from orderflow.operators.range_counts import count_following
from orderflow.operators.skew import salted_lookup_join
from orderflow.operators.windows import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER,
    DEFAULT_WINDOW,
    TOTAL_KEY,
)
from orderflow.sources.topics import combine
from orderflow.workspace import materialize

DELAYS_SECONDS = (0, 10, 30, 60, 120, 300, 900)


def revision_log(
    orders: DataFrame,
    trigger: str = DEFAULT_TRIGGER,
    window: str = DEFAULT_WINDOW,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute the running totals emitted by each batch of the metrics job."""
    increments = _batch_increments(
        orders, trigger, window, ["user_name"], money.order_value()
    )
    accepted = _with_batch_aggregate(
        increments.filter(~_is_dropped_by_watermark(micros(lateness))),
        "batch_rows",
        F.count("*"),
    )
    # Each total has at most one increment per batch, regardless of its order count.
    running_window = Window.partitionBy(*TOTAL_KEY).orderBy("batch_start")
    return accepted.select(
        "batch_start",
        *TOTAL_KEY,
        F.sum("order_count").over(running_window).alias("order_count"),
        money.round_to_cents(F.sum("revenue").over(running_window)).alias("revenue"),
        "batch_rows",
    )


def lateness_tradeoff(
    orders: DataFrame,
    delays_seconds: Sequence[int] = DELAYS_SECONDS,
    trigger: str = DEFAULT_TRIGGER,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Report the orders and revenue dropped at each candidate watermark delay."""

    def build_aggregates(delay: int) -> dict[str, Column]:
        is_dropped = _is_dropped_by_watermark(delay * SECOND)
        return {
            "total_orders": sum_or_zero(F.col("order_count")),
            "lost_orders": sum_or_zero(F.when(is_dropped, F.col("order_count"))),
            "lost_revenue": money.finite_total(F.when(is_dropped, F.col("revenue"))),
        }

    increments = _batch_increments(
        orders, trigger, window, [], money.finite_or_null(money.order_value())
    )
    return compare_setting_values(
        increments, "delay_seconds", delays_seconds, build_aggregates
    )


def join_lateness_tradeoff(
    orders: DataFrame,
    payments: DataFrame,
    delays_seconds: Sequence[int] = DELAYS_SECONDS,
    trigger: str = DEFAULT_TRIGGER,
    bound: str = DEFAULT_JOIN_BOUND,
) -> DataFrame:
    """Count the order-payment pairs that the enrichment job drops at each candidate watermark delay.

    The slower topic sets the watermark. A pair is dropped if either record arrives at or behind it.
    Spark applies a watermark to late records one batch later, so this is an upper bound on actual drops.
    Retained pairs are counted in event-time order per order id, without materializing the join.
    """

    def build_aggregates(delay: int) -> dict[str, Column]:
        total, retained = (
            sum_or_zero(F.when(F.col("delay").eqNullSafe(value), F.col("pairs")))
            for value in (None, delay)
        )
        return {"total_pairs": total, "lost_pairs": total - retained}

    columns = (
        "order_id",
        "event_time",
        window_start("arrived_at", trigger).alias("batch_start"),
    )
    events = materialize(
        combine(
            {"orders": orders.select(*columns), "payments": payments.select(*columns)}
        ),
        "events",
    )
    event_time = F.unix_micros("event_time")
    is_order = F.col("topic") == "orders"
    max_order_time = _max_time_before_batch(F.when(is_order, event_time))
    max_payment_time = _max_time_before_batch(F.when(~is_order, event_time))
    min_progress = F.when(
        max_order_time.isNotNull() & max_payment_time.isNotNull(),
        F.least(max_order_time, max_payment_time),
    )
    events_with_progress = _with_batch_aggregate(events, "progress", min_progress)
    # A null delay is the baseline, in which no records are dropped.
    retained_events = (
        events_with_progress.filter(F.isnotnull("order_id"))
        .withColumn(
            "delay",
            F.explode(F.lit([None, *set(delays_seconds)]).cast("array<bigint>")),
        )
        .filter(
            F.coalesce(
                F.col("progress") - event_time < F.col("delay") * SECOND, F.lit(True)
            )
        )
        .withColumn("trial", F.struct("order_id", "delay"))
    )
    join_sides = retained_events.filter(is_order), retained_events.filter(~is_order)
    match_counts = count_following(
        *join_sides, "trial", "event_time", [micros(bound) / SECOND]
    )
    pair_counts = match_counts.select(
        "trial.delay", (F.col("copies") * F.col("counts")[0]).alias("pairs")
    )
    return compare_setting_values(
        pair_counts, "delay_seconds", delays_seconds, build_aggregates
    )


def _batch_increments(
    orders: DataFrame, trigger: str, window: str, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute each batch's increment to each window total, with an ``overdue`` column.

    ``overdue`` is the maximum event time of earlier batches minus the window end, in microseconds.
    """
    increments = materialize(
        orders.groupBy(
            window_start("arrived_at", trigger).alias("batch_start"),
            window_start("event_time", window).alias("window_start"),
            *keys,
        ).agg(
            F.count("*").alias("order_count"),
            money.money_sum(value).alias("revenue"),
            F.max(F.unix_micros("event_time")).alias("newest"),
        ),
        "increments",
    )
    overdue = F.col("progress") - F.unix_micros("window_start") - micros(window)
    return _with_batch_aggregate(
        increments, "progress", _max_time_before_batch(F.col("newest"))
    ).withColumn("overdue", overdue)


def _max_time_before_batch(event_time: Column) -> Column:
    """Build a per-batch aggregate for the maximum ``event_time`` across all earlier batches."""
    # This window processes one row per trigger interval, regardless of traffic volume.
    preceding_window = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.max(F.max(event_time)).over(preceding_window)


def _with_batch_aggregate(
    df: DataFrame, column_name: str, agg_expr: Column
) -> DataFrame:
    """Add a per-batch aggregate to each row as ``column_name``.

    The aggregates are materialized first, so Spark knows whether they are small enough to broadcast.
    If not, salting splits the skewed batches caused by traffic spikes.
    """
    batch_aggregates = materialize(
        df.groupBy("batch_start").agg(agg_expr.alias(column_name)), "batch-figures"
    )
    return salted_lookup_join(df, batch_aggregates, ["batch_start"])


def _is_dropped_by_watermark(delay_micros: int) -> Column:
    return F.coalesce(F.col("overdue") >= delay_micros, F.lit(False))
