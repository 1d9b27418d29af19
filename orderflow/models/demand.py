"""Seven-day forecast of daily orders per dish.

Daily counts of a single dish are mostly noise, so the forecast is top-down: daily totals are
modelled with weekday seasonality and a trend, then allocated to dishes by their recent share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import utc_date
from orderflow.workspace import materialize

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 28
_FITTING_PASSES = 20


def forecast_week(orders: DataFrame, menu: DataFrame, start_date: date) -> DataFrame:
    """Forecast every dish for the seven days from ``start_date``, training on earlier orders only.

    The output also includes the actual orders and, as a baseline, those of a week earlier.
    """
    day, count = F.col("day"), F.col("count")
    daily_counts = materialize(
        orders.groupBy(
            "item", F.datediff(utc_date("event_time"), F.lit(start_date)).alias("day")
        )
        .count()
        .join(menu, "item", "left_semi"),
        "daily-demand",
    )
    past_totals = dict(daily_counts.filter(day < 0).groupBy(day).sum("count").collect())
    forecast_totals = F.lit(forecast_daily_totals(past_totals))
    weighted_total = sum(
        total * 2 ** (offset / _HALF_LIFE_DAYS)
        for offset, total in sorted(past_totals.items())
    )

    recent_entry = F.when(
        day.between(-_DAYS_PER_WEEK, _DAYS_PER_WEEK - 1), F.struct(day, count)
    )
    dish_stats = daily_counts.groupBy("item").agg(
        F.sum(F.when(day < 0, count * 2 ** (day / _HALF_LIFE_DAYS))).alias("weighted"),
        F.map_from_entries(F.collect_list(recent_entry)).alias("recent"),
    )
    share = F.coalesce(
        F.try_divide("weighted", F.lit(float(weighted_total))), F.lit(0.0)
    )
    return (
        menu.join(dish_stats, "item", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1))))
        .select(
            "item",
            F.date_add(F.lit(start_date), day).alias("order_date"),
            F.coalesce(F.col("recent")[day], F.lit(0)).alias("actual_orders"),
            F.coalesce(F.col("recent")[day - _DAYS_PER_WEEK], F.lit(0)).alias(
                "baseline_orders"
            ),
            (share * forecast_totals[day]).alias("forecast_orders"),
        )
    )


def forecast_daily_totals(past_totals: Mapping[int, int]) -> list[float]:
    """Forecast total orders for days 0 to 6 from the totals of days -1, -2 and so on.

    A daily total is a weekday factor times a weekly level, and the levels follow a linear trend. The
    two are fitted alternately on all days, weighted by recency. No trend is fitted with less than
    three weeks of history, and an unseen weekday gets the average factor.
    """
    days = np.arange(min(past_totals, default=0), 0)
    totals = np.array([past_totals.get(day, 0) for day in days], float)
    if not totals.any():
        return [0.0] * _DAYS_PER_WEEK
    weeks, weekdays = np.divmod(days, _DAYS_PER_WEEK)
    weights = 2 ** (days / _HALF_LIFE_DAYS)
    design = np.vander(weeks, 2 if len(days) >= 3 * _DAYS_PER_WEEK else 1)
    levels = np.ones(len(days))
    for _ in range(_FITTING_PASSES):
        observed, expected = (
            np.bincount(weekdays, weights * values, _DAYS_PER_WEEK)
            for values in (totals, levels)
        )
        factors = np.divide(
            observed,
            expected,
            out=np.full(_DAYS_PER_WEEK, observed.sum() / expected.sum()),
            where=expected > 0,
        )
        trend_coefs = np.linalg.lstsq(
            design.T * (weights * factors[weekdays]) @ design,
            design.T @ (weights * totals),
        )[0]
        levels = np.maximum(design @ trend_coefs, 0)
    return (max(trend_coefs[-1], 0.0) * factors).tolist()
