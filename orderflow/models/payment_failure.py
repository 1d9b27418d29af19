"""Predict the probability that an order's first payment fails.

A logistic regression on the order's value and hour gives the probability for an average user.
A per-user effect is then added to the log-odds for known users, shrunk towards zero for those
with few orders.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import instant, utc_hour
from orderflow.models.parameters import load_parameters, save_parameters
from orderflow.operators.skew import salted_lookup_join, measure_skew
from orderflow.reports.payments import STATUSES
from orderflow.workspace import cached

_HOURS = 24
# Values above this quantile of the training orders are bulk orders or typos, and are clipped to it.
_CAP_QUANTILE = 0.99
# Bins per unit of log value. The cap is rounded up to a bin edge.
_CAP_STEPS = 10
# Prior precision (inverse variance) of user effects, on the log-odds scale.
_USER_PRECISION = 3.0


def order_features(orders: DataFrame) -> DataFrame:
    """Build one feature row per order id. ``log_value`` is 0 where the order has no valid price."""
    value = money.finite_or_null(money.order_value())
    log_value = F.when(value > 0, F.log1p(value)).otherwise(0.0)
    return (
        orders.groupBy("order_id")
        .agg(
            F.min("event_time").alias("ordered_at"),
            F.min("user_name").alias("user_name"),
            F.max(log_value).alias("log_value"),
        )
        .withColumn("hour", utc_hour("ordered_at"))
    )


def first_outcomes(payments: DataFrame) -> DataFrame:
    """Label each order id with ``did_fail`` from its first payment, ignoring unknown statuses."""
    event_time = F.col("event_time")
    did_fail = F.min(F.when(F.col("status") == "failed", event_time)).eqNullSafe(
        F.min(event_time)
    )
    return (
        payments.filter(F.col("status").isin(*STATUSES))
        .groupBy("order_id")
        .agg(did_fail.alias("did_fail"))
    )


def train(orders: DataFrame, payments: DataFrame, model_dir: str) -> None:
    """Fit the model on the given rows and save it to a new directory."""
    with cached(
        order_features(orders)
        .join(first_outcomes(payments), "order_id")
        .drop("order_id")
    ) as train_df:
        cap = _learn_cap(train_df)
        weights = _fit_weights(
            train_df.withColumn("log_value", F.least("log_value", F.lit(cap)))
        )
        weights["max_log_value"] = cap
        prob = _sigmoid(_log_odds(weights))
        # One Newton step from zero, under a normal prior.
        effect = F.sum(F.col("did_fail").cast("int") - prob) / (
            F.sum(prob * (1 - prob)) + _USER_PRECISION
        )
        user_effects = (
            train_df.filter(F.isnotnull("user_name"))
            .groupBy("user_name")
            .agg(effect.alias("user_effect"))
        )
        user_effects.write.parquet(f"{model_dir}/user_effects")
    save_parameters(orders.sparkSession, model_dir, weights)


def score(
    orders: DataFrame, model_dir: str, since: datetime | str | None = None
) -> DataFrame:
    """Predict ``failure_probability`` with a saved model for each order id first seen at or after ``since``."""
    spark = orders.sparkSession
    features = order_features(orders)
    if since is not None:
        features = features.filter(F.col("ordered_at") >= instant(since))
        orders = orders.filter(F.col("event_time") >= instant(since))
    user_effects = spark.read.schema("user_name string, user_effect double").parquet(
        f"{model_dir}/user_effects"
    )
    log_odds = _log_odds(load_parameters(spark, model_dir)) + F.coalesce(
        "user_effect", F.lit(0.0)
    )
    with_effects = salted_lookup_join(
        features,
        user_effects,
        ["user_name"],
        "left",
        measure_skew(orders, ["user_name"]),
    )
    return with_effects.select(
        "order_id", _sigmoid(log_odds).alias("failure_probability")
    )


def backtest(
    orders: DataFrame, payments: DataFrame, cutoff: datetime | str, model_dir: str
) -> DataFrame:
    """Train on the rows before ``cutoff``, then score the later orders and join their actual outcomes."""
    is_before_cutoff = F.col("event_time") < instant(cutoff)
    train(orders.filter(is_before_cutoff), payments.filter(is_before_cutoff), model_dir)
    scored = score(orders, model_dir, since=cutoff).join(
        first_outcomes(payments), "order_id"
    )
    return scored.select("order_id", "did_fail", "failure_probability")


def _learn_cap(train_df: DataFrame) -> float:
    """Compute the cap. A double's log spans only a few thousand bins, so the exact quantile needs little memory."""
    value_bin = F.ceil(F.col("log_value") * _CAP_STEPS)
    return (
        math.ceil(train_df.agg(F.percentile(value_bin, _CAP_QUANTILE)).first()[0] or 0)
        / _CAP_STEPS
    )


def _fit_weights(train_df: DataFrame) -> dict:
    """Fit the regression on a few thousand pre-aggregated bins, so the optimiser never rescans the orders."""
    log_value = F.col("log_value")
    hour_flags = [F.col("hour") == hour for hour in range(_HOURS)]
    features = F.array(
        log_value, *[flag.cast("double") for flag in (log_value == 0, *hour_flags)]
    )
    binned_df = (
        train_df.groupBy(
            "hour",
            F.ceil(log_value * 10),
            F.col("did_fail").cast("double").alias("label"),
        )
        .agg(F.avg(log_value).alias("log_value"), F.count("*").alias("orders"))
        .select(array_to_vector(features).alias("features"), "label", "orders")
    )
    with cached(binned_df):
        label_counts = dict(binned_df.groupBy("label").sum("orders").collect())
        if len(label_counts) < 2:
            smoothed_odds = (label_counts.get(1.0, 0) + 1) / (
                label_counts.get(0.0, 0) + 1
            )
            return {
                "intercept": math.log(smoothed_odds),
                "log_value": 0.0,
                "unpriced": 0.0,
                "hours": [0.0] * _HOURS,
            }
        # L2 regularisation equivalent to a standard normal prior on each weight. It weakens as the order count grows.
        reg_param = 1 / sum(label_counts.values())
        model = LogisticRegression(
            weightCol="orders", regParam=reg_param, standardization=False, tol=1e-4
        ).fit(binned_df)
    value_weight, unpriced_weight, *hour_weights = model.coefficients.toArray().tolist()
    return {
        "intercept": model.intercept,
        "log_value": value_weight,
        "unpriced": unpriced_weight,
        "hours": hour_weights,
    }


def _log_odds(weights: dict) -> Column:
    log_value = F.least("log_value", F.lit(weights["max_log_value"]))
    value_term = F.when(log_value == 0, weights["unpriced"]).otherwise(
        log_value * weights["log_value"]
    )
    return weights["intercept"] + value_term + F.lit(weights["hours"])[F.col("hour")]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
