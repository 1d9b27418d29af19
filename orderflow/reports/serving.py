"""Serving queries over the metrics history: latest totals, leaderboards and lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.times import instant, utc_date
from orderflow.operators import ordered
from orderflow.operators.ranking import rank_globally, top_n_per_key
from orderflow.operators.windows import TOTAL_KEY

LATEST_VIEW = "latest_metrics"

# Select the latest revision of each user's most recent window.
_LATEST_QUERY = """
SELECT user_name, newest.window_start, newest.window_end, newest.order_count, newest.revenue
FROM (
    SELECT user_name, max(struct(window_start, id, window_end, order_count, revenue)) AS newest
    FROM {history}
    GROUP BY user_name
)
"""


def latest_metrics(history: DataFrame) -> DataFrame:
    """Return the current totals for each user's most recent window."""
    return history.sparkSession.sql(_LATEST_QUERY, history=history)


def create_latest_view(spark: SparkSession, history_path: str) -> None:
    """Create or replace the SQL view ``latest_metrics`` over a Parquet history.

    The view is stored as SQL text, so each query sees all revisions written before it runs.
    """
    relation = f"parquet.`{history_path.replace('`', '``')}`"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {LATEST_VIEW} AS {_LATEST_QUERY.format(history=relation)}"
    )


def revenue_sort_order() -> list[Column]:
    """Return the leaderboard sort order: revenue descending, with ties broken by user name."""
    return [F.desc("revenue"), F.asc("user_name")]


def rank_by_revenue(user_metrics: DataFrame) -> DataFrame:
    """Rank all users by revenue and return them sorted by the rank column, ``place``."""
    return rank_globally(user_metrics, revenue_sort_order())


def leaderboards_by_day(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return an end-of-day snapshot of the ``top_n`` users for each day with writes.

    Each version of a user's metrics is valid for a date range. Only the top N within the same range
    can reach a leaderboard, so only those are exploded into daily rows, regardless of the user count.
    """
    revisions = history.filter(F.isnotnull("written_at")).withColumn(
        "since", utc_date("written_at")
    )
    user_window = Window.partitionBy("user_name").orderBy("since")
    user_metrics = (
        revisions.groupBy("user_name", "since")
        .agg(F.max(F.struct("window_start", "id", "revenue")).alias("best"))
        .withColumns(
            {
                "best": F.max("best").over(user_window),
                "until": F.lead("since").over(user_window),
            }
        )
        .select("user_name", "since", "until", "best.window_start", "best.revenue")
    )
    effective_dates = F.filter(
        "days",
        lambda day: (day >= F.col("since"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    daily_candidates = (
        top_n_per_key(user_metrics, ["since", "until"], revenue_sort_order(), top_n)
        .withColumn("days", revisions.agg(F.collect_set("since")).scalar())
        .select(
            F.explode(effective_dates).alias("as_of_date"),
            "user_name",
            "window_start",
            "revenue",
        )
    )
    ranked = top_n_per_key(
        daily_candidates, ["as_of_date"], revenue_sort_order(), top_n
    )
    return ranked.select("as_of_date", "place", "user_name", "window_start", "revenue")


def revisions_between(
    history: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return all revisions of windows starting in ``[start, end)``; ``is_current`` flags the latest per key."""
    revisions = history.filter(
        (F.col("window_start") >= instant(start))
        & (F.col("window_start") < instant(end))
    )
    if "window_date" in history.columns:
        inclusive_end = F.timestamp_micros(F.unix_micros(instant(end)) - 1)
        revisions = revisions.filter(
            F.col("window_date").between(
                utc_date(instant(start)), utc_date(inclusive_end)
            )
        )
    latest_ids = revisions.groupBy(*TOTAL_KEY).agg(
        F.max("id").alias("id"), F.lit(True).alias("is_current")
    )
    flagged = revisions.join(latest_ids, [*TOTAL_KEY, "id"], "left")
    return flagged.select(
        *history.columns, F.isnotnull("is_current").alias("is_current")
    )


def user_revision_history(history: DataFrame, user: str) -> DataFrame:
    """Return a user's revisions, numbered within each window, with the revenue change from the previous one."""
    revisions = history.filter(F.col("user_name") == F.lit(user)).select(
        "id", "window_start", "order_count", "revenue"
    )
    window_functions = {
        "revision_no": ordered.row_number(),
        "before": ordered.previous_row("revenue"),
    }
    revenue_change = F.coalesce(
        F.col("revenue") - F.col("before.revenue"), F.col("revenue")
    )
    numbered = ordered.apply_window_functions(
        revisions, ["window_start"], ["id"], window_functions
    )
    return numbered.withColumn("revenue_change", revenue_change).drop("before")
