"""Plans that run reports on archived orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.reports import capacity, estimates, orders, payments
from orderflow.sources.tables import read_archives, read_table
from orderflow.workspace import materialize


def amount_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due and the stored amount for every archived order.

    ``amount_due`` is quantity times price, rounded to cents. ``amount_stored`` is null if the amount
    does not fit in a money column.
    """
    return orders.amounts_due(read_table(spark, data_dir, "order_archive"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order ids delivered more than once, and whether the duplicates conflict.

    Duplicates that are identical or differ only in timestamp can safely be dropped. Conflicting
    duplicates differ in content and need to be resolved.
    """
    return orders.duplicate_deliveries(read_table(spark, data_dir, "order_archive"))


def item_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day and item, with subtotals and a grand total.

    Distinct buyer counts are not additive, so an exact count is computed for each ``grain``.
    """
    return orders.revenue_cube(read_table(spark, data_dir, "order_archive"))


def minute_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per minute and flag traffic anomalies.

    A burst is a minute with at least ten orders and over five times the previous hour's mean. A
    silence is a minute with no orders when that mean is at least two.
    """
    return orders.traffic_alerts(read_table(spark, data_dir, "order_archive"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who return in later weeks.

    This separates growth from churn. A user's cohort is the week of their first order, and weeks
    start on Monday.
    """
    return orders.cohort_retention(read_table(spark, data_dir, "order_archive"))


def user_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of orders across users.

    Shows which accounts are hot keys, and their peak order count in a single window.
    """
    return capacity.user_skew(read_table(spark, data_dir, "order_archive"))


def join_bound_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that match a payment for join bounds from ten seconds to one day.

    Use this to tune ``join_bound``: a longer bound matches more orders, but keeps each in state longer.
    """
    return capacity.bound_tradeoff(*read_archives(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount due with the amount collected for each order.

    Used for the accounting close. Only successful payments count, however late they arrived,
    deduplicated by payment id within each order.
    """
    return payments.settlement(*read_archives(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that the three-minute join does not match, with the reason.

    An unmatched payment has a missing or unknown order id, or is early or late. For early and late
    payments, ``order_time`` is the time of the order they failed to match.
    """
    return payments.find_unmatched_payments(*read_archives(spark, data_dir))


def payment_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find joined payments whose amount differs from the order's amount due.

    The join ignores amounts, so tips, split payments and wrong units are detected only here. Any
    difference of one cent or more is reported.
    """
    return payments.amount_mismatches(*read_archives(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were charged the same amount more than once.

    A double charge requires two distinct payment ids, so redelivered payments do not count.
    ``excess`` is the amount to refund.
    """
    return payments.double_charges(read_table(spark, data_dir, "payment_archive"))


def daily_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from order to payment attempt to successful payment.

    Shows the stage at which orders drop off. ``recovered`` counts orders that were paid after a
    failed attempt.
    """
    return payments.daily_funnel(*read_archives(spark, data_dir))


def payment_retry_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status transitions after failed, pending and successful payment attempts.

    Shows whether retries help and how soon they occur. An order's last attempt transitions to ``end``.
    """
    return payments.retry_transitions(read_table(spark, data_dir, "payment_archive"))


def user_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily charges, credits and running balance.

    The balance is what the user owes at the end of the day. Redelivered orders and payments are
    deduplicated.
    """
    return payments.running_balance(*read_archives(spark, data_dir))


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of orders linked by shared payments.

    Orders in a group must be reconciled together. Each group is identified by its minimum order id.
    """
    return payments.settlement_groups(read_table(spark, data_dir, "payment_archive"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily user sketches and use them to estimate daily and weekly active users.

    Sketches are mergeable, so any date range can be queried without rescanning the orders. The
    standard error is about 1%.
    """
    sketches_df = estimates.daily_user_sketches(
        read_table(spark, data_dir, "order_archive")
    )
    return estimates.active_users(materialize(sketches_df, "daily-user-sketches"))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of the delay from order to payment.

    A growing tail warns that payments will start to fall outside the join bound. The rank error is
    at most 0.05%.
    """
    return estimates.payment_delay_quantiles(*read_archives(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters, the accounts with at least 0.5% of all orders.

    Finds hot keys in one pass, without the shuffle by user that ``user_skew_profile`` needs.
    """
    return estimates.find_heavy_hitter_users(
        read_table(spark, data_dir, "order_archive")
    )
