"""Windowed aggregation that captures late orders in a side output instead of dropping them.

Spark's watermark drops late rows without exposing them, so this stream tracks the maximum
event time itself, in a table with one row per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import money
from orderflow.functions.times import floor_to, micros
from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.operators.windows import DEFAULT_LATENESS, TOTAL_SCHEMA, window_aggregate
from orderflow.sinks.batch_table import BatchTable, resolve_write_order
from orderflow.sinks.fan_out import Batch, fan_out
from orderflow.sources.tables import POSITIONED_ORDER_SCHEMA
from orderflow.streaming.metrics import WindowSettings
from orderflow.streaming.runtime import start_stream


@dataclass(frozen=True, kw_only=True)
class LateOrderSettings(WindowSettings):
    """Settings for the late order capture stream.

    watermark_delay: how long after its end a window still accepts orders.
    """

    stream_name: str = "late_orders"
    watermark_delay: str = DEFAULT_LATENESS


def late_orders_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of orders that arrived after their window closed, with the watermark at that time."""
    return BatchTable(
        spark,
        f"{output_dir}/late_orders",
        f"{POSITIONED_ORDER_SCHEMA}, mark_time timestamp",
    )


def start_late_order_capture(
    spark: SparkSession, settings: LateOrderSettings
) -> StreamingQuery:
    """Aggregate orders by window, routing those whose window has closed to the late orders table.

    A batch's watermark is the maximum event time of all previous batches minus the watermark delay.
    Windows that end at or before the watermark are closed.
    """
    late_table = late_orders_table(spark, settings.output_dir).create()
    increments_table = _increments_table(spark, settings.output_dir).create()
    progress_table = BatchTable(
        spark, f"{settings.output_dir}/progress", "newest_micros bigint"
    ).create()
    window_micros = micros(settings.window_duration)
    delay_micros = micros(settings.watermark_delay)

    def process_batch(batch: Batch) -> None:
        # Progress is written last, so it acts as the commit marker for the batch.
        if progress_table.holds(batch.token):
            return
        sequence_number = resolve_write_order(
            [late_table, increments_table, progress_table], batch.token
        )
        last_progress = progress_table.read_newest().first()
        max_event_micros = F.lit(
            last_progress.newest_micros if last_progress else None
        ).cast("bigint")
        window_end = (
            floor_to(F.unix_micros("event_time"), window_micros) + window_micros
        )
        is_late = F.coalesce(
            window_end <= max_event_micros - delay_micros, F.lit(False)
        )

        late_orders = batch.rows.filter(is_late).withColumn(
            "mark_time", F.timestamp_micros(max_event_micros - delay_micros)
        )
        late_table.append_if_any(late_orders, batch.token, sequence_number)
        aggregations = {
            "order_count": F.count("*"),
            "revenue": money.money_sum(money.order_value()),
        }
        batch_totals = window_aggregate(
            batch.rows.filter(~is_late),
            ["user_name"],
            aggregations,
            length=settings.window_duration,
        )
        increments_table.append(batch_totals, batch.token, sequence_number)
        new_max_micros = F.greatest(
            max_event_micros, F.unix_micros(F.max("event_time"))
        )
        progress_table.append(
            batch.rows.agg(new_max_micros.alias("newest_micros")),
            batch.token,
            sequence_number,
        )

    return start_stream(
        spark,
        fan_out(settings.orders(spark, *POSITION_COLUMNS), process_batch),
        settings,
        "append",
    )


def timely_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return totals per window and user, excluding late orders."""
    return (
        _increments_table(spark, output_dir)
        .read()
        .groupBy("window_start", "window_end", "user_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            money.total(F.col("revenue")).alias("revenue"),
        )
    )


def _increments_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/timely_increments", TOTAL_SCHEMA)
