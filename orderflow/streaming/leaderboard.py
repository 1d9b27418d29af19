"""Publish a snapshot of the top users by cumulative revenue after every batch.

Revenue can decrease, which promotes users with no new orders, so the top N cannot be computed from
the previous top N and the batch alone. Each snapshot therefore keeps a buffer of runners-up. The full
user totals table is scanned only when enough top users drop in rank to exhaust that buffer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import money
from orderflow.functions.times import window_start
from orderflow.operators.ranking import latest_per_key
from orderflow.operators.windows import DEFAULT_TRIGGER
from orderflow.reports.serving import revenue_sort_order
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.fan_out import Batch, fan_out
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.streaming.runtime import (
    OrderSourceSettings,
    TableOutputSettings,
    start_stream,
)
from orderflow.workspace import cached

_STANDING_COLUMNS = ("user_name", "order_count", "revenue")
_STANDING_SCHEMA = "user_name string, order_count bigint, revenue double"
_LEADERBOARD_SCHEMA = f"batch_start timestamp, place int, {_STANDING_SCHEMA}, previous_place int, is_listed boolean"


@dataclass(frozen=True, kw_only=True)
class LiveLeaderboardSettings(OrderSourceSettings, TableOutputSettings):
    """Settings for the live leaderboard.

    places: the number of users in each published snapshot.
    reserve_places: the number of runners-up to buffer; affects performance, not results.
    batch_length: each snapshot is labelled with its batch's arrival time, rounded down to this interval.
    """

    stream_name: str = "live_leaderboard"
    places: int = 100
    reserve_places: int = 1_000
    batch_length: str = DEFAULT_TRIGGER


def start_live_leaderboard(
    spark: SparkSession, settings: LiveLeaderboardSettings
) -> StreamingQuery:
    """Write the top users by cumulative revenue, with their previous ranks, after each batch."""
    totals_table = KeyedTable(
        spark, f"{settings.output_dir}/user_totals", _STANDING_SCHEMA, ["user_name"]
    ).create()
    snapshots_table = _leaderboard_table(spark, settings.output_dir).create()
    updated_totals = (
        settings.orders(spark, "arrived_at")
        .filter(F.isnotnull("user_name"))
        .groupBy("user_name")
        .agg(
            F.count("*").alias("order_count"),
            money.finite_total(money.order_value()).alias("revenue"),
            window_start(F.max("arrived_at"), settings.batch_length).alias(
                "batch_start"
            ),
        )
    )

    def get_top_users(standings: DataFrame) -> DataFrame:
        return (
            standings.select(*_STANDING_COLUMNS)
            .orderBy(*revenue_sort_order())
            .limit(settings.places + settings.reserve_places)
        )

    def publish_snapshot(batch: Batch) -> None:
        totals_table.upsert(batch.rows, batch.token)
        previous_snapshot = snapshots_table.read_newest()
        start_micros = batch.rows.agg(F.unix_micros(F.max("batch_start"))).first()[0]
        with cached(
            get_top_users(_get_guaranteed_top_standings(previous_snapshot, batch.rows))
        ) as candidates:
            top_users = (
                candidates
                if candidates.count() >= settings.places
                else get_top_users(totals_table.read())
            )
            ranked = _rank_standings(top_users, previous_snapshot, settings.places)
            snapshots_table.append(
                ranked.withColumn(
                    "batch_start", F.timestamp_micros(F.lit(start_micros))
                ),
                batch.token,
            )

    return start_stream(
        spark, fan_out(updated_totals, publish_snapshot), settings, "update"
    )


def published_lists(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all published snapshots. ``previous_place`` is null for users not listed in the previous one."""
    published = _leaderboard_table(spark, output_dir).read().filter("is_listed")
    return published.select(
        "batch_start", "place", *_STANDING_COLUMNS, "previous_place"
    )


def _get_guaranteed_top_standings(
    previous_snapshot: DataFrame, updated_totals: DataFrame
) -> DataFrame:
    """Return the standings that are guaranteed to outrank all other users.

    A user in neither the previous snapshot nor the updated totals still ranks below that snapshot's last row.
    """
    cutoff = previous_snapshot.orderBy(F.desc("place")).first()
    if cutoff is None:
        return updated_totals
    standings = previous_snapshot.select(*_STANDING_COLUMNS).union(
        updated_totals.select(*_STANDING_COLUMNS)
    )
    latest_standings = latest_per_key(standings, ["user_name"], ["order_count"])
    revenue = F.col("revenue")
    return latest_standings.filter(
        (revenue > cutoff.revenue)
        | ((revenue == cutoff.revenue) & (F.col("user_name") <= cutoff.user_name))
    )


def _rank_standings(
    top_users: DataFrame, previous_snapshot: DataFrame, top_n: int
) -> DataFrame:
    """Rank users by revenue, flag the top N and join their previous ranks.

    ``top_users`` is already limited to the top N plus the buffer, so a single-partition window is safe.
    """
    previous_ranks = previous_snapshot.filter("is_listed").select(
        "user_name", F.col("place").alias("previous_place")
    )
    return (
        top_users.withColumn(
            "place", F.row_number().over(Window.orderBy(*revenue_sort_order()))
        )
        .withColumn("is_listed", F.col("place") <= top_n)
        .join(previous_ranks, "user_name", "left")
    )


def _leaderboard_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/leaderboard_lists", _LEADERBOARD_SCHEMA)
