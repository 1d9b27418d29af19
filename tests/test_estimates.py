"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans import archives, streams, topics
from orderflow.reports import estimates
from orderflow.sources.tables import read_table
from tests.samples import NOON, collect_rows


def assert_close(estimate, expected):
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def test_approx_daily_and_weekly_active_users(spark, data_dir):
    users_by_day = defaultdict(set)
    for name, event_time in collect_rows(
        read_table(spark, data_dir, "order_archive"), "user_name", "event_time"
    ):
        users_by_day[event_time.date()] |= {name} - {None}
    estimated = collect_rows(archives.approx_active_users(spark, data_dir))
    assert sorted(day for day, _, _ in estimated) == sorted(users_by_day)
    for day, daily, weekly in estimated:
        assert_close(daily, len(users_by_day[day]))
        assert_close(
            weekly,
            len(
                set().union(
                    *[users_by_day[day - timedelta(days_ago)] for days_ago in range(7)]
                )
            ),
        )


def test_daily_sketches_are_compact_and_merge_across_date_range(spark):
    day = F.col("id") % 4
    user = F.floor(F.col("id") / 4)
    orders_df = spark.range(400_000).select(
        (user + day * 50_000).cast("string").alias("user_name"),
        F.timestamp_seconds(day * 86_400 + int(NOON.timestamp())).alias("event_time"),
    )
    sketches_df = estimates.daily_user_sketches(orders_df)
    assert all(
        size < 20_000 for (size,) in collect_rows(sketches_df, F.length("users"))
    )
    [(estimate,)] = collect_rows(
        estimates.active_users_between(
            sketches_df, NOON.date(), NOON.date() + timedelta(2)
        )
    )
    assert_close(estimate, 200_000)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    ordered_at, delays = {}, defaultdict(list)
    for order_id, event_time in collect_rows(
        read_table(spark, data_dir, "order_archive"), "order_id", "event_time"
    ):
        ordered_at[order_id] = min(event_time, ordered_at.get(order_id, event_time))
    for order_id, event_time in collect_rows(
        read_table(spark, data_dir, "payment_archive"), "order_id", "event_time"
    ):
        if order_id in ordered_at:
            delays[ordered_at[order_id].date()].append(
                (event_time - ordered_at[order_id]).total_seconds()
            )

    estimated = collect_rows(archives.approx_payment_delay_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in estimated} == {
        day: len(values) for day, values in delays.items()
    }
    for day, count, *quantiles in estimated:
        sorted_delays = sorted(delays[day])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def assert_heavy_hitters_found(orders_df):
    counts = Counter(
        name for (name,) in collect_rows(orders_df, "user_name") if name is not None
    )
    reported = {
        name: metrics
        for name, *metrics in collect_rows(estimates.find_heavy_hitter_users(orders_df))
    }
    total = counts.total()
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= set(
        reported
    )
    for name, (estimate, reported_total) in reported.items():
        assert reported_total == total
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_finds_heavy_hitter_users(spark, data_dir):
    assert_heavy_hitters_found(read_table(spark, data_dir, "order_archive"))


@pytest.mark.parametrize("tasks", [1, 8])
def test_finds_heavy_hitters_in_high_cardinality_input(spark, tasks):
    row_id = F.col("id")
    user = (
        F.when(row_id < 1_000, "just in")
        .when(row_id < 1_799, "just out")
        .otherwise(row_id.cast("string"))
    )
    assert_heavy_hitters_found(
        spark.range(0, 200_000, 1, tasks).select(user.alias("user_name"))
    )


def test_streaming_buyer_estimates(spark, data_dir):
    windows = defaultdict(list)
    for order_id, name, event_time in collect_rows(
        topics.decode_orders(spark, data_dir), "order_id", "user_name", "event_time"
    ):
        windows[event_time - (event_time - NOON) % timedelta(minutes=5)].append(
            (order_id, name)
        )
    estimated = collect_rows(streams.stream_approx_buyers(spark, data_dir))
    assert {start: count for start, count, *_ in estimated} == {
        start: len(rows) for start, rows in windows.items()
    }
    for start, _, buyers, distinct_orders in estimated:
        assert_close(buyers, len({name for _, name in windows[start]} - {None}))
        assert_close(distinct_orders, len({order_id for order_id, _ in windows[start]}))
