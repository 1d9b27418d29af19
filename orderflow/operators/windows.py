"""Event-time window aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import money

# Default window duration, watermark delay and trigger interval for the metrics.
DEFAULT_WINDOW = "1 minute"
DEFAULT_LATENESS = "30 seconds"
DEFAULT_TRIGGER = "10 seconds"

TOTAL_KEY = ("window_start", "user_name")
TOTAL_SCHEMA = "window_start timestamp, window_end timestamp, user_name string, order_count bigint, revenue double"


def with_optional_watermark(
    df: DataFrame, time: str, lateness: str | None
) -> DataFrame:
    """Set a watermark delay of ``lateness`` if ``df`` is streaming. ``None`` retains all state."""
    return df.withWatermark(time, lateness) if df.isStreaming and lateness else df


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    *,
    length: str = DEFAULT_WINDOW,
    slide: str | None = None,
    lateness: str | None = DEFAULT_LATENESS,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate by key and epoch-aligned window ``[window_start, window_end)``, omitting empty windows."""
    return (
        with_optional_watermark(df, time, lateness)
        .groupBy(F.window(time, length, slide), *keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            *measures,
        )
    )


def order_measures() -> dict[str, Column]:
    """Return order count and revenue aggregates, including duplicate and unpaid orders. NaN prices propagate."""
    return {"order_count": F.count("*"), "revenue": money.total(money.order_value())}


def order_totals(
    orders_df: DataFrame,
    length: str = DEFAULT_WINDOW,
    slide: str | None = None,
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute order count and revenue per window and user.

    Partial aggregation reduces a hot user key to one row per window and task before the shuffle.
    """
    return window_aggregate(
        orders_df,
        ["user_name"],
        order_measures(),
        length=length,
        slide=slide,
        lateness=lateness,
    )
