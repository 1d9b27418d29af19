"""Order reports: pricing, duplicate deliveries, revenue, traffic anomalies and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import DAY, HOUR, MINUTE, floor_to, utc_date, week_start

_MINUTES_PER_HOUR = HOUR // MINUTE


def amounts_due(orders: DataFrame) -> DataFrame:
    """Return each order's value rounded to cents, as a double and, if it fits, as the storage decimal type."""
    priced = orders.select(
        "order_id",
        "event_time",
        money.round_to_cents(money.order_value()).alias("amount_due"),
    )
    return priced.withColumn(
        "amount_stored", money.to_stored_decimal(F.col("amount_due"))
    )


def duplicate_deliveries(orders: DataFrame) -> DataFrame:
    """Find duplicate order ids and classify them as identical, restamped or conflicting."""
    finding = (
        F.when(F.col("versions") > 1, "conflicting")
        .when(F.col("first_time") != F.col("last_time"), "restamped")
        .otherwise("identical")
    )
    return (
        orders.groupBy("order_id", "user_name", "item", "quantity", "price")
        .agg(
            F.count("*").alias("copies"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("finding", finding)
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units, distinct buyers and revenue by day and item, with subtotals and a grand total."""
    grain = F.lit(["day_item", "day", "item", "total"])[F.grouping_id()]
    return (
        orders.withColumn("order_date", utc_date("event_time"))
        .cube("order_date", "item")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.count_distinct("user_name").alias("buyers"),
            money.finite_total(money.order_value()).alias("revenue"),
        )
        .select(
            "grain", "order_date", "item", "order_count", "units", "buyers", "revenue"
        )
    )


def traffic_alerts(
    orders: DataFrame,
    burst_factor: int = 5,
    min_burst: int = 10,
    min_baseline_rate: int = 2,
) -> DataFrame:
    """Return zero-filled order counts per minute, flagging bursts and silences relative to the previous hour.

    Each day includes a one-hour lookback, so days can be processed independently.
    """
    minute, day = F.col("minute"), F.col("day")
    counts = orders.groupBy(
        floor_to(F.unix_micros("event_time"), MINUTE).alias("minute")
    ).count()
    minutes_of_day = F.sequence(
        F.greatest("first", day - HOUR),
        F.least("last", day + DAY - MINUTE),
        F.lit(MINUTE),
    )
    time_spine = (
        counts.agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn(
            "day",
            F.explode(F.sequence(floor_to(F.col("first"), DAY), "last", F.lit(DAY))),
        )
        .withColumn("minute", F.explode(minutes_of_day))
    )
    lookback = (
        Window.partitionBy(day).orderBy(minute).rowsBetween(-_MINUTES_PER_HOUR, -1)
    )
    count = F.col("order_count")
    baseline = F.col("previous_hour_orders")
    alert = F.when(
        (count >= min_burst) & (count * _MINUTES_PER_HOUR > baseline * burst_factor),
        "burst",
    ).when(
        (count == 0) & (baseline >= min_baseline_rate * _MINUTES_PER_HOUR), "silence"
    )
    return (
        time_spine.join(counts, "minute", "left")
        .withColumn("order_count", F.coalesce("count", F.lit(0)))
        .withColumn(
            "previous_hour_orders",
            F.when(minute >= F.col("first") + HOUR, F.sum(count).over(lookback)),
        )
        .filter(minute >= day)
        .select(
            F.timestamp_micros(minute).alias("window_start"),
            count,
            baseline,
            alert.alias("alert"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first order."""
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        orders.filter(F.isnotnull("user_name"))
        .select("user_name", utc_date(week_start("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
