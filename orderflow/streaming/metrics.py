"""Streaming metrics job that logs each update to the order count and revenue per user and window."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import constraints, windows
from orderflow.sinks.database import MetricsDatabase
from orderflow.sinks.fan_out import Batch, Sink, fan_out, print_totals
from orderflow.sinks.history import (
    DEFAULT_FOLD_EVERY,
    MetricsHistory,
    quarantine_table,
    with_write_time,
)
from orderflow.streaming.health import observe_windows
from orderflow.streaming.runtime import (
    OrderSourceSettings,
    TableOutputSettings,
    start_stream,
)


@dataclass(frozen=True, kw_only=True)
class WindowSettings(OrderSourceSettings, TableOutputSettings):
    """Settings for a stream that aggregates orders by event-time window.

    window_duration: the length of a window.
    watermark_delay: how long a window accepts late orders after it ends; "none" keeps it open indefinitely.
    """

    window_duration: str = windows.DEFAULT_WINDOW
    watermark_delay: str | None = windows.DEFAULT_LATENESS


@dataclass(frozen=True, kw_only=True)
class HistorySettings(TableOutputSettings):
    """Settings for storing the metrics history under ``output_dir`` or in a database.

    database_url: JDBC URL of a PostgreSQL or Derby database that stores the history instead of output_dir.
    database_table: the history table, created if absent.
    database_view: the view of each user's latest totals, created if absent.
    database_user: the account to connect as.
    database_password: the account's password; set it in the environment rather than on the command line.
    database_user_column: the name of the user column in the history table.
    """

    database_url: str | None = field(default=None, repr=False)
    database_table: str = "order_metrics"
    database_view: str = "latest_metrics"
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    database_user_column: str = "user_name"

    def database(self, spark: SparkSession) -> MetricsDatabase:
        return MetricsDatabase(
            spark,
            self.database_url,
            self.database_table,
            view=self.database_view,
            user=self.database_user,
            password=self.database_password,
            user_column=self.database_user_column,
        )


@dataclass(frozen=True, kw_only=True)
class MetricsSettings(WindowSettings, HistorySettings):
    """Settings for the metrics job.

    console_rows: maximum number of updated totals to print per batch; defaults to all. Use 0 for large runs.
    fold_every: compact the history under output_dir by date after this many writes; "none" defers to a separate job.
    """

    stream_name: str = "order_metrics"
    console_rows: int | None = None
    fold_every: int | None = DEFAULT_FOLD_EVERY


def start_metrics(spark: SparkSession, settings: MetricsSettings) -> StreamingQuery:
    """Append each batch's updated window totals to the history and print them to the console.

    Both sinks share one query, which avoids duplicating topic reads and state. Totals that violate
    the history's constraints are quarantined under ``output_dir`` instead of failing the job.
    """
    orders = settings.orders(spark)
    if settings.health_dir:
        orders = observe_windows(orders, settings.window_duration)
    totals = windows.order_totals(
        orders, settings.window_duration, lateness=settings.watermark_delay
    )
    sink = (
        _database_sink(spark, settings)
        if settings.database_url
        else _history_sink(spark, settings)
    )
    writer = fan_out(
        totals, lambda batch: print_totals(batch, settings.console_rows), sink
    )
    return start_stream(spark, writer, settings, "update")


def read_history(spark: SparkSession, settings: HistorySettings) -> DataFrame:
    """Read the metric revisions from the configured history store."""
    history = (
        settings.database(spark)
        if settings.database_url
        else MetricsHistory(spark, settings.output_dir)
    )
    return history.read()


def _history_sink(spark: SparkSession, settings: MetricsSettings) -> Sink:
    history = MetricsHistory(spark, settings.output_dir, settings.fold_every).create()
    return lambda batch: history.append(batch.rows, batch.token)


def _database_sink(spark: SparkSession, settings: MetricsSettings) -> Sink:
    database = settings.database(spark).create()
    quarantine = quarantine_table(spark, settings.output_dir).create()

    def write_batch(batch: Batch) -> None:
        valid_df, rejected_df = constraints.split(batch.rows, database.rules())
        quarantine.append_if_any(with_write_time(rejected_df), batch.token)
        database.append(valid_df)

    return write_batch
