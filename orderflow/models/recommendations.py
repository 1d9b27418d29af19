"""Recommend dishes that a user has not tried, using item-based collaborative filtering.

A dish is scored by the probability of reaching it in a short random walk: from one of the user's
dishes, to another buyer of that dish, to one of that buyer's dishes. An account that orders
everything adds little weight to each dish, so it cannot dominate the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.ranking import rank_globally, top_n_per_key
from orderflow.workspace import materialize

# Broadcast up to this many dish-to-dish weights (about 50 MB). Larger tables use a shuffle join.
_MAX_BROADCAST_WEIGHTS = 1_000_000


def recommend(
    orders: DataFrame,
    menu: DataFrame,
    top_n: int = 5,
    max_broadcast_weights: int = _MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Return the ``top_n`` untried menu dishes for each user who has ordered from the menu."""
    dish_index = materialize(
        rank_globally(menu.select("item"), ["item"]).select(
            "item", (F.col("place") - 1).cast("int").alias("dish")
        ),
        "dishes",
    )
    # Each user's collected set is bounded by the menu size.
    user_dishes = materialize(
        orders.filter(F.isnotnull("user_name"))
        .join(dish_index, "item")
        .groupBy("user_name")
        .agg(F.collect_set("dish").alias("tried")),
        "tastes",
    )
    weights = materialize(_transition_probabilities(user_dishes), "walk-weights")
    if weights.count() <= max_broadcast_weights:
        weights = F.broadcast(weights)
    scores = _score_untried_dishes(user_dishes, weights, dish_index.count(), top_n)
    ranked = top_n_per_key(scores, ["user_name"], [F.desc("score"), "dish"], top_n)
    return ranked.join(dish_index, "dish").select("user_name", "place", "item")


def _transition_probabilities(user_dishes: DataFrame) -> DataFrame:
    """Compute the ``source`` to ``target`` transition probability for dish pairs that share a buyer."""
    sources = user_dishes.select(F.explode("tried").alias("source"), "tried")
    pair_weights = (
        sources.select(
            "source",
            F.explode("tried").alias("target"),
            (1 / F.size("tried")).alias("vote"),
        )
        .groupBy("source", "target")
        .agg(F.sum("vote").alias("votes"))
    )
    buyer_counts = sources.groupBy("source").count()
    return pair_weights.join(buyer_counts, "source").select(
        "source", "target", (F.col("votes") / F.col("count")).alias("weight")
    )


def _score_untried_dishes(
    user_dishes: DataFrame, weights: DataFrame, menu_size: int, top_n: int
) -> DataFrame:
    """Score each user's reachable untried dishes, padding with zero-score dishes to fill ``top_n``."""
    fallback_dishes = F.sequence(
        F.lit(0), F.least(F.size("tried") + top_n, F.lit(menu_size)) - 1
    )
    # Partition by user so that, with broadcast weights, aggregation and ranking need no further shuffle.
    candidates = (
        user_dishes.repartition("user_name")
        .withColumn("start", F.explode(F.array_union("tried", fallback_dishes)))
        .withColumn(
            "source", F.when(F.array_contains("tried", F.col("start")), F.col("start"))
        )
        .join(weights, "source", "left")
        .withColumn("dish", F.coalesce("target", "start"))
        .filter(~F.array_contains("tried", F.col("dish")))
    )
    # Round so that ties, which are broken by dish index, do not depend on summation order.
    return candidates.groupBy("user_name", "dish").agg(
        F.round(F.coalesce(F.sum("weight"), F.lit(0.0)), 10).alias("score")
    )
