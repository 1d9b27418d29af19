"""Plans that serve, audit, compact and backfill the metrics history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs import backfill, compaction
from orderflow.operators.windows import DEFAULT_WINDOW, TOTAL_KEY, order_totals
from orderflow.reports import history, serving
from orderflow.sources.tables import read_table, table_path
from orderflow.workspace import scratch_folder


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most recent window from the ``latest_metrics`` SQL view.

    The view is evaluated at query time. It uses the last revision written for each window, even if
    its totals are lower than an earlier revision's.
    """
    serving.create_latest_view(spark, table_path(data_dir, "order_metrics"))
    return spark.table(serving.LATEST_VIEW)


def revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by the revenue of their most recent window.

    Rows are sorted by ``place``. Ties are broken by name, so the ranking is deterministic.
    """
    return serving.rank_by_revenue(latest_metrics(spark, data_dir))


def leaderboard_as_of(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top leaderboard entries as of the end of each day.

    To reproduce what a dashboard showed at the time, snapshots are based on write time. Revisions
    without a write time are ignored.
    """
    return serving.leaderboards_by_day(
        read_table(spark, data_dir, "order_metrics"), places
    )


def history_range_lookup(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02-26",
    end: str = "2025-02-27",
) -> DataFrame:
    """Return all revisions of the windows from ``start`` (inclusive) to ``end`` (exclusive).

    Intended for incident investigation. Superseded revisions are included; ``is_current`` flags the
    current ones.
    """
    return serving.revisions_between(
        read_table(spark, data_dir, "order_metrics"), start, end
    )


def history_user_lookup(
    spark: SparkSession, data_dir: str, user: str = "canteen-orvulo"
) -> DataFrame:
    """Return one user's revisions, each with its delta from the previous revision.

    Use this to trace a disputed total. The revenue deltas of a window sum to its current
    revenue.
    """
    return serving.user_revision_history(
        read_table(spark, data_dir, "order_metrics"), user
    )


def history_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retried writes, regressions and the overcount from summing all revisions, per day.

    A revision identical to the previous one is a retry. A drop in order count indicates a replay
    or concurrent writers.
    """
    return history.write_audit(read_table(spark, data_dir, "order_metrics"))


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current per-minute totals to hours, days and weeks.

    Summing the raw history would double-count superseded revisions. Weeks start on Monday.
    """
    return history.rollup(read_table(spark, data_dir, "order_metrics"))


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals that do not match the archived orders.

    Mismatches show where the stream dropped or double-counted orders. Only the time range covered
    by both tables is compared.
    """
    return history.reconcile(
        read_table(spark, data_dir, "order_metrics"),
        read_table(spark, data_dir, "order_archive"),
    )


def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current total per window and user, partitioned by day, and return that table.

    The result is smaller than the revision log and is safe to sum. The log is not modified.
    """
    revisions = read_table(spark, data_dir, "order_metrics")
    folder = output_dir or scratch_folder(spark, "compaction")
    return compaction.compact_history(revisions, folder).drop("window_date")


def window_metrics_backfill(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Compute order count and revenue per window and user over the full order archive.

    This reproduces the metrics job's totals for periods beyond the topic's retention. Unpaid
    orders and duplicates are included.
    """
    return order_totals(read_table(spark, data_dir, "order_archive"), window)


def metrics_table_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a history from the archive and return each quarantined total's constraint violations.

    In a database, any one of these totals would fail its entire batch on every retry.
    """
    orders = read_table(spark, data_dir, "order_archive")
    quarantine = backfill.backfill_history(
        orders, output_dir or scratch_folder(spark, "backfill")
    ).quarantine
    return quarantine.read().select(
        *TOTAL_KEY, F.explode("reasons").alias("rule_name"), "order_count"
    )


def metrics_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history's current totals, upsert the archive's totals and return the result.

    This repairs the mismatches found by ``metrics_reconciliation``. ``merge_action`` records the
    action applied to each row. Rerunning the merge leaves the totals unchanged.
    """
    folder = output_dir or scratch_folder(spark, "merge")
    backfill.initialize_current_totals(
        read_table(spark, data_dir, "order_metrics"), folder
    )
    return backfill.merge_backfill(read_table(spark, data_dir, "order_archive"), folder)
