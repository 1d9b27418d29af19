"""Plans for the streams that clean, archive and monitor the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs import system
from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.plans.bounded import HALF_HOUR, BoundedRun
from orderflow.sources.replay import arrival_slot
from orderflow.sources.tables import read_table, table_path
from orderflow.streaming import (
    archive,
    dashboards,
    hygiene,
    leaderboard,
    order_status,
    sessions,
)
from orderflow.streaming.health import HealthLog


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both topics against their contracts and return the dead letters with their reasons.

    This protects consumers from producers that skip validation. Dead letters retain their original
    bytes, so they can be repaired and redriven.
    """
    run = BoundedRun(spark, data_dir, "dead_letters")
    run.catch_up(hygiene.start_dead_letters, hygiene.DeadLetterSettings)
    dead_letters = hygiene.dead_letter_table(spark, run.folder).read()
    return dead_letters.select(
        "topic",
        *POSITION_COLUMNS,
        "reason",
        F.length("record_value").cast("bigint").alias("value_bytes"),
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream in half-hour batches, keeping the first record per order id.

    Delivery is at-least-once, and duplicates would inflate counts and revenue. Records are ordered
    by arrival, then by partition and offset.
    """
    run = BoundedRun(spark, data_dir, "unique_orders")
    run.by_half_hours(hygiene.start_deduplication, hygiene.DeduplicationSettings)
    orders = hygiene.unique_orders_table(spark, run.folder).read()
    return orders.select(
        "order_id",
        "user_name",
        "item",
        "quantity",
        "price",
        "event_time",
        *POSITION_COLUMNS,
    )


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed orders that have an unknown item or an incorrect price.

    These suggest point-of-sale terminals with a stale menu. Prices within half a cent of the list
    price are accepted.
    """
    run = BoundedRun(spark, data_dir, "price_check")
    run.catch_up(
        hygiene.start_price_check,
        hygiene.PriceCheckSettings,
        menu_path=table_path(data_dir, "menu_prices"),
    )
    flagged = hygiene.flagged_orders_table(spark, run.folder).read()
    return flagged.select(
        *POSITION_COLUMNS, "order_id", "item", "price", "list_price", "finding"
    )


def stream_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into a date-partitioned copy of the order archive and return the copy.

    Only orders that differ from every existing row are inserted, so the merge is idempotent for
    resent orders and retried batches. ``is_new`` flags the inserted rows.
    """
    run = BoundedRun(spark, data_dir, "order_archiving")
    archive_dir = f"{run.folder}/archive"
    archive.bootstrap_archive(read_table(spark, data_dir, "order_archive"), archive_dir)
    run.by_half_hours(
        archive.start_archiving, archive.ArchiveSettings, archive_dir=archive_dir
    )
    return archive.read_archive(spark, archive_dir).drop("event_date")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's payment status, resuming the stream for each half hour of arrivals.

    Unlike the enrichment join, this has no time bound, so it shows whether an order was ever paid.
    A payment whose order has not arrived is marked ``orphan``.
    """
    run = BoundedRun(spark, data_dir, "order_status")
    table = order_status.order_status_table(spark, run.folder).create()
    for _ in run.replay(
        arrival_slot(HALF_HOUR), "order_topic", "payment_topic"
    ).deliveries():
        run.catch_up(order_status.start_order_status, order_status.OrderStatusSettings)
    return table.read().drop("revisions")


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch input, late records, state, event time and duration for both streaming jobs.

    This reveals lag, dropped records and excessive state in the metrics and enrichment jobs. Both
    are resumed for each half hour of arrivals.
    """
    run = BoundedRun(spark, data_dir, "health")
    health_dir = f"{run.folder}/health"
    for _ in run.replay(
        arrival_slot(HALF_HOUR), "order_topic", "payment_topic"
    ).deliveries():
        system.run_streams(
            spark,
            run.settings(
                system.StreamPairSettings, console_rows=0, health_dir=health_dir
            ),
        )
    batches = HealthLog(spark, health_dir).read()
    return batches.withColumn("stream_name", F.substring_index("stream_name", "_", -1))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order topic by user, starting a new session after a gap of over five minutes.

    Users order several items seconds apart, so a session represents a purchase better than a single
    order does. Open sessions are included.
    """
    run = BoundedRun(spark, data_dir, "user_sessions")
    run.catch_up(sessions.start_sessions, sessions.SessionSettings)
    return sessions.read_sessions(spark, run.folder)


def stream_top_items(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the most ordered items in each five-minute window of the order topic.

    This shows the kitchen what is in demand. Ties are broken by name, and open windows are included.
    """
    run = BoundedRun(spark, data_dir, "item_totals")
    run.catch_up(dashboards.start_item_totals, dashboards.ItemTotalsSettings)
    return dashboards.top_items(spark, run.folder, places)


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by cumulative revenue after each half hour, with their previous ranks.

    This ranks by revenue to date, whereas ``revenue_leaderboard`` uses each user's latest minute.
    """
    run = BoundedRun(spark, data_dir, "live_leaderboard")
    run.by_half_hours(
        leaderboard.start_live_leaderboard,
        leaderboard.LiveLeaderboardSettings,
        batch_length=HALF_HOUR,
    )
    return leaderboard.published_lists(spark, run.folder)


def stream_payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows of the payment topic with a failure rate above 20%.

    The baseline rate is about 10%, so twice that suggests an outage. Windows with fewer than ten
    payments raise no alert because the sample is too small.
    """
    run = BoundedRun(spark, data_dir, "payment_failures")
    run.catch_up(dashboards.start_failure_rates, dashboards.FailureRateSettings)
    return dashboards.failure_alerts(spark, run.folder)


def stream_approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders in each five-minute window of the order topic.

    Exact counts would require keeping every name in the state store. The estimates have a standard
    error of about 1%.
    """
    run = BoundedRun(spark, data_dir, "buyer_estimates")
    run.catch_up(dashboards.start_buyer_estimates, dashboards.BuyerEstimateSettings)
    estimates = dashboards.buyer_estimates_table(spark, run.folder).read()
    return estimates.select("window_start", "order_count", "buyers", "distinct_orders")
