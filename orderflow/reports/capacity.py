"""Capacity planning for the streaming jobs from retained events: join bounds, state, rate limits and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.times import MINUTE, SECOND, floor_to, micros, window_start
from orderflow.operators import codec, ordered
from orderflow.operators.choices import compare_setting_values, sum_or_zero
from orderflow.operators.range_counts import count_following
from orderflow.operators.windows import DEFAULT_TRIGGER
from orderflow.sources.topics import combine

BOUNDS_SECONDS = (10, 30, 60, 180, 300, 900, 3600, 86400)
HEADROOMS = (1, 2, 4, 8, 16)


def bound_tradeoff(
    orders: DataFrame,
    payments: DataFrame,
    bounds_seconds: Sequence[int] = BOUNDS_SECONDS,
) -> DataFrame:
    """Count joined pairs, matched orders and unmatched orders for each candidate join time bound."""

    def build_aggregates(bound: int) -> dict[str, Column]:
        match_count = F.col("counts")[bounds_seconds.index(bound)]
        row_count = F.col("copies")
        return {
            "pair_count": sum_or_zero(match_count * row_count),
            "matched_orders": sum_or_zero(F.when(match_count > 0, row_count)),
            "unmatched_orders": sum_or_zero(F.when(match_count == 0, row_count)),
        }

    match_counts = count_following(
        orders, payments, "order_id", "event_time", bounds_seconds
    )
    return compare_setting_values(
        match_counts, "bound_seconds", bounds_seconds, build_aggregates
    )


def rate_limit_tradeoff(
    records: DataFrame,
    headrooms: Sequence[int] = HEADROOMS,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Estimate consumer lag per topic for each candidate batch size limit.

    ``batch_limit`` is ``headroom`` times the mean arrivals per trigger interval, rounded up. A
    record counts as delayed if it misses the first batch that could have processed it.
    """
    batch = F.col("batch")
    arrivals = F.col("arrivals")
    limit = F.col("batch_limit")
    # These windows process one row per trigger interval, regardless of traffic volume.
    topic_window = Window.partitionBy("topic")
    running_window = Window.partitionBy("topic", "headroom").orderBy(batch)
    # The backlog is the cumulative excess of arrivals over capacity, minus its running minimum.
    excess_after_batch = F.sum(arrivals).over(running_window) - limit * (batch + 1)
    min_excess_before_batch = F.min(F.col("lead") - arrivals + limit).over(
        running_window
    )
    return (
        records.groupBy(
            "topic",
            F.floor(F.unix_micros("arrived_at") / micros(trigger)).alias("batch"),
        )
        .agg(F.count("*").alias("arrivals"))
        .withColumn("batch", batch - F.min(batch).over(topic_window))
        .withColumns(
            {
                "total": F.sum(arrivals).over(topic_window),
                "batches": F.max(batch).over(topic_window) + 1,
            }
        )
        .withColumn("headroom", F.explode(F.lit(list(headrooms))))
        .withColumn(
            "batch_limit", F.ceil(F.col("headroom") * F.col("total") / F.col("batches"))
        )
        .withColumn("lead", excess_after_batch)
        .withColumn(
            "backlog", F.greatest(F.col("lead") - min_excess_before_batch, F.lit(0))
        )
        .groupBy("topic", "headroom", limit)
        .agg(
            F.sum(F.least(arrivals, "backlog")).alias("delayed_records"),
            F.max("backlog").alias("peak_backlog"),
        )
        .withColumn(
            "longest_delay_seconds",
            F.ceil(F.col("peak_backlog") / limit) * (micros(trigger) / SECOND),
        )
    )


def estimate_join_state(
    order_records: DataFrame,
    payment_records: DataFrame,
    bound_minutes: int = 3,
    lateness_minutes: int = 2,
) -> DataFrame:
    """Estimate the records and bytes in the enrichment job's state at each minute boundary.

    Matched records remain in state because they can match again.
    """
    size = F.length("record_value").alias("size")
    decoded = combine(
        {
            "orders": codec.decode_orders(order_records, [size]).select(
                "event_time", "size"
            ),
            "payments": codec.decode_payments(payment_records, [size]).select(
                "event_time", "size"
            ),
        }
    )
    is_order = F.col("topic") == "orders"
    retention_minutes = F.when(is_order, bound_minutes + lateness_minutes).otherwise(
        lateness_minutes
    )
    return (
        decoded.groupBy(
            "topic", floor_to(F.unix_micros("event_time"), MINUTE).alias("minute")
        )
        .agg(F.count("*").alias("records"), F.sum("size").alias("size"))
        .withColumn(
            "age", F.explode(F.array_remove(F.sequence(F.lit(0), retention_minutes), 0))
        )
        .groupBy(
            F.timestamp_micros(
                F.col("minute") + F.col("age").cast("bigint") * MINUTE
            ).alias("at_time")
        )
        .agg(
            sum_or_zero(F.when(is_order, F.col("records"))).alias("orders_held"),
            sum_or_zero(F.when(~is_order, F.col("records"))).alias("payments_held"),
            F.sum("size").alias("bytes_held"),
        )
    )


def user_skew(orders: DataFrame) -> DataFrame:
    """Rank users by order count, with their peak orders per minute and the cumulative share of orders."""
    user_counts = (
        orders.groupBy("user_name", window_start("event_time", "1 minute"))
        .count()
        .groupBy("user_name")
        .agg(
            F.sum("count").alias("order_count"),
            F.max("count").alias("peak_minute_orders"),
        )
    )
    window_functions = {
        "place": ordered.row_number(),
        "cumulative": ordered.running_sum(F.col("order_count")),
    }
    ranked = ordered.apply_windows_in_blocks(
        user_counts,
        [],
        [F.desc("order_count"), F.asc_nulls_first("user_name")],
        window_functions,
    )
    share = F.col("cumulative") / orders.agg(F.count("*")).scalar()
    return ranked.withColumn("cumulative_share", share).drop("cumulative")
