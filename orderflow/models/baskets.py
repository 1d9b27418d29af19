"""Market basket analysis of dishes that are ordered together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import utc_date
from orderflow.workspace import cached, materialize, shuffle_partitions

ITEM_SET_SCHEMA = "item_set string, set_size int, basket_count bigint, lift double"


def frequent_item_sets(
    orders: DataFrame, min_baskets: int = 5, inverse_min_support: int = 400
) -> DataFrame:
    """Return itemsets of two or more dishes that meet the minimum support, with their lift.

    A basket is what one user ordered on one day. Infrequent dishes cannot be in a frequent itemset and
    are filtered out before baskets are collected, which bounds basket size even for a walk-in account.
    """
    basket_items = orders.select(
        "user_name", utc_date("event_time").alias("day"), "item"
    ).dropna()
    total_baskets = basket_items.select("user_name", "day").distinct().count()
    min_support_count = max(min_baskets, math.ceil(total_baskets / inverse_min_support))
    frequent_items = (
        basket_items.distinct()
        .groupBy("item")
        .count()
        .filter(F.col("count") >= min_support_count)
    )
    baskets = (
        # Materialize this side so Spark knows its size when planning the join.
        basket_items.join(
            materialize(frequent_items, "common-items"), "item", "left_semi"
        )
        .groupBy("user_name", "day")
        .agg(F.collect_set("item").alias("items"))
    )
    item_sets = _run_fp_growth(baskets.select("items"), min_support_count)
    if item_sets is None:
        return orders.sparkSession.createDataFrame([], ITEM_SET_SCHEMA)

    item_support = item_sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("freq") / total_baskets).alias("share")
    )
    return (
        item_sets.filter(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(item_support, "item")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("expected_share"))
        .select(
            F.array_join(F.sort_array("items"), " | ").alias("item_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("basket_count"),
            (F.col("freq") / total_baskets / F.col("expected_share")).alias("lift"),
        )
    )


def _run_fp_growth(baskets: DataFrame, min_support_count: int) -> DataFrame | None:
    num_partitions = shuffle_partitions(baskets.sparkSession)
    with cached(baskets):
        num_baskets = baskets.count()
        if num_baskets < min_support_count:
            return None
        # FP-growth takes support as a fraction and rounds the count up, so subtracting 0.5 gives the exact threshold.
        model = FPGrowth(
            minSupport=(min_support_count - 0.5) / num_baskets,
            numPartitions=num_partitions,
        ).fit(baskets)
        return materialize(model.freqItemsets, "item-sets")
