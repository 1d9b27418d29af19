"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.sketches import distinct_sketch
from orderflow.functions.times import seconds_between, utc_date
from orderflow.operators.skew import salted_lookup_join
from orderflow.reports.payments import first_order_times
from orderflow.workspace import shuffle_partitions

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with m counters has a count error of at most this factor * row count / m.
_COUNT_ERROR_FACTOR = 3.5


def daily_user_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of each day's active users, suitable for storing and reusing."""
    return orders.groupBy(utc_date("event_time").alias("order_date")).agg(
        distinct_sketch("user_name").alias("users")
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users using only the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.isnotnull("daily_users"))
    )


def active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct active users over an inclusive date range using only the daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("order_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users")
    )


def payment_delay_quantiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-payment delay for each order date."""
    delay = seconds_between("ordered_at", "event_time")
    quantiles = F.percentile_approx(
        delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        salted_lookup_join(
            payments.select("order_id", "event_time"),
            first_order_times(orders),
            ["order_id"],
        )
        .groupBy(utc_date("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("payment_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_hitter_users(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find users with at least ``min_share`` of orders, in one pass and without shuffling by user.

    Orders with a null user name are excluded. The count error is at most ``max_error`` of the
    remaining orders, so users up to ``2 * max_error`` below ``min_share`` may also be returned.
    """
    threshold = min_share - max_error
    max_users = math.ceil(1 / (threshold - max_error))
    num_counters = max(max_users, math.ceil(_COUNT_ERROR_FACTOR / max_error))
    sketch = F.expr(f"approx_top_k_accumulate(user_name, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_users})"
    )
    # Each scan task builds a sketch. Merge them in groups first, so that the final task receives
    # one sketch per shuffle partition regardless of table size.
    return (
        orders.filter(F.isnotnull("user_name"))
        .groupBy(F.spark_partition_id() % shuffle_partitions(orders.sparkSession))
        .agg(sketch.alias("sketch"), F.count("*").alias("orders"))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("orders").alias("total_orders"))
        .select(F.inline("top"), "total_orders")
        .filter(F.col("count") >= threshold * F.col("total_orders"))
        .select(
            F.col("item").alias("user_name"),
            F.col("count").alias("estimated_orders"),
            "total_orders",
        )
    )
