"""Latest-record deduplication, top-N selection and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators import ordered
from orderflow.workspace import checkpointed


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, plus any ``measures`` over all its rows.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in measures
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest, *[measure.alias(name) for name, measure in measures.items()])
        .select(*keys, "_newest.*", *measures)
        .select(*dict.fromkeys([*df.columns, *measures]))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key is not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def rank_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return all rows in order with a 1-based row number in ``place``, using one distributed sort."""
    blocks_df = checkpointed(ordered.partition_sorted_blocks(df, order_by))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_block"))
    # One row per shuffle partition at most, so this is safe to sort in one task and to broadcast.
    offsets_df = blocks_df.groupBy("_block").agg(
        (cumulative_count - F.max("_position")).alias("_shift")
    )
    rank = F.col("_position") + F.col("_shift")
    return blocks_df.join(F.broadcast(offsets_df), "_block").select(
        *df.columns, rank.alias("place")
    )
