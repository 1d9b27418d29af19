"""Per-user anomaly detection that ranks orders for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import seconds_between, utc_hour
from orderflow.operators.ranking import rank_globally
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize

# Weight of the global prior, as a pseudo-count of orders. Stabilises the estimates for new users.
_PRIOR_ORDERS = 20
# Prevents a small deviation in a low-variance feature from producing a large z-score.
_MIN_STDDEV = 0.25


def score_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Score and rank every order id by its deviation from the user's baseline.

    Each feature is standardised with the user's leave-one-out mean and standard deviation, so an
    outlier cannot mask itself. ``anomaly_score`` is the L2 norm of those z-scores, and ``main_signal``
    names the largest in magnitude. Orders without a user are compared with the global baseline.
    """
    features = _feature_columns()
    features_df = materialize(
        _order_facts(orders, payments).select(
            "order_id",
            "user_name",
            "ordered_at",
            *[value.alias(name) for name, value in features.items()],
        ),
        "order-traits",
    )
    global_stats = features_df.agg(
        *[_moments(name).alias(name) for name in features]
    ).first()
    user_stats = features_df.groupBy("user_name").agg(
        F.struct(*[_moments(name).alias(name) for name in features]).alias("own")
    )
    z_scores = {
        name: _z_score(F.col(name), F.col("own")[name], *global_stats[name])
        for name in features
    }
    top_signal = F.greatest(
        *[
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in features
        ]
    )
    scored = (
        salted_lookup_join(features_df, user_stats, ["user_name"], "left")
        .withColumns(z_scores)
        .select(
            "order_id",
            "user_name",
            "ordered_at",
            F.round(F.sqrt(sum(F.col(name) ** 2 for name in features)), 4).alias(
                "anomaly_score"
            ),
            top_signal["name"].alias("main_signal"),
        )
    )
    return rank_globally(scored, [F.desc("anomaly_score"), "order_id"])


def _order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    order_summary = orders.groupBy("order_id").agg(
        F.min("user_name").alias("user_name"),
        F.min("event_time").alias("ordered_at"),
        F.max(money.finite_or_null(money.order_value())).alias("due"),
    )
    collected = F.when(
        F.col("status") == "success", money.finite_or_null(F.col("amount"))
    )
    payment_summary = (
        payments.groupBy("order_id", "payment_id")
        .agg(
            F.min("event_time").alias("attempted_at"),
            F.max(collected).alias("collected"),
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min("attempted_at").alias("attempted_at"),
            F.sum("collected").alias("collected"),
        )
    )
    return order_summary.join(payment_summary, "order_id", "left")


def _feature_columns() -> dict[str, Column]:
    """Return the features, null where unknown. Most are log-scaled, making amounts and delays roughly normal."""

    def signed_log(value: Column) -> Column:
        return F.signum(value) * F.log1p(F.abs(money.finite_or_null(value)))

    return {
        "order_value": signed_log(F.col("due")),
        "night_order": (~utc_hour("ordered_at").between(6, 21)).cast("double"),
        "payment_attempts": F.log1p(F.coalesce("attempts", F.lit(0))),
        "payment_delay": signed_log(seconds_between("ordered_at", "attempted_at")),
        "amount_gap": signed_log(F.col("collected") - F.col("due")),
    }


def _moments(name: str) -> Column:
    return F.struct(
        F.count(name).alias("n"),
        F.sum(name).alias("sum"),
        F.sum(F.col(name) ** 2).alias("squares"),
    )


def _z_score(
    value: Column,
    user_stats: Column,
    count: int,
    total: float | None,
    sum_squares: float | None,
) -> Column:
    if not count:
        return F.lit(0.0)

    def smoothed_mean(
        user_sum: Column, current_value: Column, global_mean: float
    ) -> Column:
        leave_one_out_sum = F.coalesce(user_sum - current_value, F.lit(0.0))
        return (leave_one_out_sum + _PRIOR_ORDERS * global_mean) / (
            F.coalesce(user_stats["n"] - 1, F.lit(0)) + _PRIOR_ORDERS
        )

    mean = smoothed_mean(user_stats["sum"], value, total / count)
    variance = (
        smoothed_mean(user_stats["squares"], value**2, sum_squares / count) - mean**2
    )
    return F.coalesce(
        (value - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2))), F.lit(0.0)
    )
