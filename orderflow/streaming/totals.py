"""Current, final, sliding and audited window totals, as alternatives to the revision log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import window_start
from orderflow.operators.windows import (
    DEFAULT_TRIGGER,
    TOTAL_KEY,
    TOTAL_SCHEMA,
    order_measures,
    order_totals,
    window_aggregate,
)
from orderflow.sinks.batch_table import WRITE_ORDER, BatchTable
from orderflow.sinks.fan_out import Batch, fan_out, print_totals
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.streaming.metrics import WindowSettings
from orderflow.streaming.runtime import start_appends, start_stream, start_upserts

_BATCH_TOTALS_SCHEMA = f"{TOTAL_SCHEMA}, batch_start timestamp"
_RECEIPT_SCHEMA = "batch_start timestamp, rows_written bigint, orders_covered bigint"


@dataclass(frozen=True, kw_only=True)
class CurrentTotalsSettings(WindowSettings):
    """Settings for the current totals stream.

    batch_length: each batch is labelled with its arrival time, rounded down to this interval.
    """

    stream_name: str = "current_totals"
    batch_length: str = DEFAULT_TRIGGER


@dataclass(frozen=True, kw_only=True)
class AuditedTotalsSettings(CurrentTotalsSettings):
    """Settings for the audited fan-out stream.

    console_rows: maximum number of updated totals to print per batch; defaults to all.
    """

    stream_name: str = "audited_totals"
    console_rows: int | None = None


@dataclass(frozen=True, kw_only=True)
class ClosedWindowSettings(WindowSettings):
    """Settings for the stream of final window totals."""

    stream_name: str = "closed_windows"


@dataclass(frozen=True, kw_only=True)
class SlidingTotalsSettings(WindowSettings):
    """Settings for the sliding window totals stream.

    window_slide: the interval between the starts of consecutive windows.
    """

    stream_name: str = "sliding_totals"
    window_duration: str = "5 minutes"
    window_slide: str = "1 minute"


def current_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of running totals per window and user, each with the batch that last updated it."""
    return KeyedTable(
        spark, f"{output_dir}/current_totals", _BATCH_TOTALS_SCHEMA, TOTAL_KEY
    )


def quarantined_totals_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table where :func:`start_current_totals` quarantines totals with a null user."""
    return BatchTable(spark, f"{output_dir}/userless_totals", _BATCH_TOTALS_SCHEMA)


def start_current_totals(
    spark: SparkSession, settings: CurrentTotalsSettings
) -> StreamingQuery:
    """Upsert the current total per window and user, which avoids double counting and makes retries idempotent.

    Totals with a null user have no valid key and are quarantined.
    """
    table = current_totals_table(spark, settings.output_dir).create()
    quarantine = quarantined_totals_table(spark, settings.output_dir).create()
    writer = fan_out(
        _totals_with_batch_start(spark, settings),
        lambda batch: quarantine.append_if_any(
            batch.rows.filter(F.isnull("user_name")), batch.token
        ),
        lambda batch: table.upsert(
            batch.rows.filter(F.isnotnull("user_name")), batch.token
        ),
    )
    return start_stream(spark, writer, settings, "update")


def closed_windows_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of final window totals, each written once."""
    return BatchTable(spark, f"{output_dir}/closed_windows", TOTAL_SCHEMA)


def start_closed_windows(
    spark: SparkSession, settings: ClosedWindowSettings
) -> StreamingQuery:
    """Write each window's totals once, after the watermark passes the end of the window."""
    totals = order_totals(
        settings.orders(spark),
        settings.window_duration,
        lateness=settings.watermark_delay,
    )
    return start_appends(
        totals, closed_windows_table(spark, settings.output_dir), settings
    )


def sliding_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of running totals per sliding window and user."""
    return KeyedTable(spark, f"{output_dir}/sliding_totals", TOTAL_SCHEMA, TOTAL_KEY)


def start_sliding_totals(
    spark: SparkSession, settings: SlidingTotalsSettings
) -> StreamingQuery:
    """Upsert each user's order count and revenue over sliding windows."""
    totals = order_totals(
        settings.orders(spark),
        settings.window_duration,
        settings.window_slide,
        settings.watermark_delay,
    )
    return start_upserts(
        totals, sliding_totals_table(spark, settings.output_dir), settings
    )


def start_audited_totals(
    spark: SparkSession, settings: AuditedTotalsSettings
) -> StreamingQuery:
    """Write updated totals to the console and a log table, with an audit trail for each sink.

    Console output is not persisted, so its row and order counts go to an audit table. See :func:`sink_accounts`.
    """
    log, audit_table = (
        table.create() for table in _audit_tables(spark, settings.output_dir)
    )

    def print_and_audit(batch: Batch) -> None:
        printed = print_totals(batch, settings.console_rows)
        audit_table.append(
            batch.rows.agg(
                *_audit_aggregates(F.lit(printed.rows), F.lit(printed.orders))
            ),
            batch.token,
        )

    writer = fan_out(
        _totals_with_batch_start(spark, settings),
        print_and_audit,
        lambda batch: log.append(batch.rows, batch.token),
    )
    return start_stream(spark, writer, settings, "update")


def sink_accounts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return row and order counts per batch and sink, from the console audit table and the stored log."""
    log, audit_table = _audit_tables(spark, output_dir)
    console_counts = audit_table.read().withColumn("sink_name", F.lit("console"))
    log_counts = (
        log.read()
        .groupBy(WRITE_ORDER)
        .agg(*_audit_aggregates(F.count("*"), F.sum("order_count")))
    )
    log_counts = log_counts.withColumn("sink_name", F.lit("history"))
    return console_counts.unionByName(log_counts).select(
        "batch_start", "sink_name", "rows_written", "orders_covered"
    )


def _audit_tables(
    spark: SparkSession, output_dir: str
) -> tuple[BatchTable, BatchTable]:
    return (
        BatchTable(spark, f"{output_dir}/totals_log", _BATCH_TOTALS_SCHEMA),
        BatchTable(spark, f"{output_dir}/console_receipts", _RECEIPT_SCHEMA),
    )


def _audit_aggregates(n_rows: Column, n_orders: Column) -> list[Column]:
    return [
        F.max("batch_start").alias("batch_start"),
        n_rows.alias("rows_written"),
        n_orders.alias("orders_covered"),
    ]


def _totals_with_batch_start(
    spark: SparkSession, settings: CurrentTotalsSettings
) -> DataFrame:
    """Compute running totals with ``batch_start``, the latest arrival time rounded down to ``batch_length``."""
    measures = {
        **order_measures(),
        "batch_start": window_start(F.max("arrived_at"), settings.batch_length),
    }
    return window_aggregate(
        settings.orders(spark, "arrived_at"),
        ["user_name"],
        measures,
        length=settings.window_duration,
        lateness=settings.watermark_delay,
    )
