"""Run SQL queries against the jobs' output tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs import (
    backfill,
    compaction,
    publish,
    redrive,
    repartition,
    state_export,
)
from orderflow.reports import serving
from orderflow.sinks.history import quarantine_table
from orderflow.streaming import (
    dashboards,
    enrichment,
    hygiene,
    late_orders,
    leaderboard,
    order_status,
    sessions,
    totals,
)
from orderflow.streaming.metrics import HistorySettings, read_history

Reader = Callable[[SparkSession, HistorySettings], DataFrame]


def _make_table_reader(open_table: Callable) -> Reader:
    return lambda spark, settings: open_table(spark, settings.output_dir).read()


def _make_report_reader(
    read_report: Callable[[SparkSession, str], DataFrame],
) -> Reader:
    return lambda spark, settings: read_report(spark, settings.output_dir)


VIEWS: dict[str, Reader] = {
    "order_metrics": read_history,
    serving.LATEST_VIEW: lambda spark, settings: serving.latest_metrics(
        read_history(spark, settings)
    ),
    "quarantined_totals": _make_table_reader(quarantine_table),
    "compacted_history": _make_report_reader(compaction.read_compacted_history),
    "merged_totals": _make_table_reader(backfill.merged_totals_table),
    "current_totals": _make_table_reader(totals.current_totals_table),
    "closed_windows": _make_table_reader(totals.closed_windows_table),
    "sliding_totals": _make_table_reader(totals.sliding_totals_table),
    "sink_accounts": _make_report_reader(totals.sink_accounts),
    "late_orders": _make_table_reader(late_orders.late_orders_table),
    "timely_totals": _make_report_reader(late_orders.timely_totals),
    "unpaid_orders": _make_table_reader(enrichment.unpaid_orders_table),
    "paid_revenue": _make_table_reader(enrichment.paid_revenue_table),
    "order_status": _make_table_reader(order_status.order_status_table),
    "rejected_events": _make_table_reader(publish.rejected_events_table),
    "producer_stops": _make_table_reader(publish.producer_stops_table),
    "dead_letters": _make_table_reader(hygiene.dead_letter_table),
    "parked_letters": _make_report_reader(redrive.parked_letters),
    "position_map": _make_report_reader(repartition.position_map),
    "held_state": _make_report_reader(state_export.held_state),
    "unique_orders": _make_table_reader(hygiene.unique_orders_table),
    "flagged_orders": _make_table_reader(hygiene.flagged_orders_table),
    "user_sessions": _make_report_reader(sessions.read_sessions),
    "top_items": _make_report_reader(dashboards.top_items),
    "buyer_estimates": _make_table_reader(dashboards.buyer_estimates_table),
    "failure_alerts": _make_report_reader(dashboards.failure_alerts),
    "leaderboard_lists": _make_report_reader(leaderboard.published_lists),
}


@dataclass(frozen=True, kw_only=True)
class ServeSettings(HistorySettings):
    """Settings for querying the jobs' output.

    sql: Spark SQL over order_metrics, latest_metrics and the views of other jobs that write to output_dir.
    """

    sql: str = f"SELECT * FROM {serving.LATEST_VIEW} ORDER BY revenue DESC, user_name"


def register_views(
    spark: SparkSession, settings: HistorySettings, view_names: Iterable[str]
) -> None:
    """Register temporary views over the output written so far. ``view_names`` are keys of ``VIEWS``."""
    for name in view_names:
        VIEWS[name](spark, settings).createOrReplaceTempView(name)


def run_query(spark: SparkSession, settings: ServeSettings) -> DataFrame:
    """Run a SQL query against the jobs' output. The default query returns the leaderboard."""
    # A table exists only once its job has run, so register only the views the query references.
    register_views(
        spark, settings, VIEWS.keys() & re.findall(r"\w+", settings.sql.lower())
    )
    return spark.sql(settings.sql)
