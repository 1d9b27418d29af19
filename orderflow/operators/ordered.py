"""Window functions over ordered groups that may be too large for one task.

A standard window sends a whole group to one task. Here an oversized group is range-partitioned
into blocks. Each block is evaluated independently and then adjusted with a one-row summary of the
group's other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderflow.operators.skew import KeySkew, measure_skew
from orderflow.workspace import materialize


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed block by block.

    within: computes the local result from the rows of one block.
    summary: the aggregate that summarizes a whole block.
    carried: computes the carry-over value from the group's block summaries.
    combine: merges the local result and the carry-over value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> BlockWindowFunction:
    """Cumulative sum of a non-null value, including the current row."""
    return BlockWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> BlockWindowFunction:
    """Row number within each group, starting at 1."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> BlockWindowFunction:
    """Cumulative maximum, including the current row and ignoring nulls."""
    return BlockWindowFunction(
        within=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summary=F.max(value),
        carried=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def group_min(value: Column) -> BlockWindowFunction:
    """Minimum over the whole group, ignoring nulls."""
    return BlockWindowFunction(
        within=lambda window: F.min(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.min(value),
        carried=lambda summary, window: F.min(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=F.least,
    )


def previous_row(*columns: str) -> BlockWindowFunction:
    """A struct of ``columns`` from the previous row; null for a group's first row."""
    value = F.struct(*columns)
    return BlockWindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, "_position"),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, BlockWindowFunction],
    load: KeySkew | None = None,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order_by``.

    Only groups with hot keys are split into blocks. If ``df`` is expensive to compute, pass as
    ``load`` the skew statistics of a cheaper table whose groups are at least as large.
    """
    load = load or measure_skew(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {name: func.within(window) for name, func in functions.items()}
    if not load.is_skewed:
        return df.withColumns(window_columns)
    is_hot = load.is_hot(keys)
    hot_df = apply_windows_in_blocks(
        df.filter(is_hot), keys, order_by, functions, load.hot_pieces
    )
    return df.filter(~is_hot).withColumns(window_columns).unionByName(hot_df)


def partition_sorted_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into ``num_blocks`` sorted blocks, numbered in ``_block``.

    ``_position`` is consecutive within a block. By default Spark chooses the number of blocks from
    the data size, up to one per shuffle partition. Range boundaries are sampled, so the result
    must be materialized if it is read more than once.
    """
    # Break ties by source partition ID so that exact duplicates can also be split across blocks.
    partition_args = (
        [*order_by, "_source"]
        if num_blocks is None
        else [num_blocks, *order_by, "_source"]
    )
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*partition_args)
        .sortWithinPartitions(*order_by)
        .select(*df.columns)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def apply_windows_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, BlockWindowFunction],
    num_blocks: int | None = None,
) -> DataFrame:
    """Like :func:`apply_window_functions`, but always uses blocks. Without keys the table is one group."""
    blocks_df = materialize(
        partition_sorted_blocks(df, [*keys, *order_by], num_blocks), "blocks"
    )
    block_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys)
    carries = [
        func.carried(F.col(name), key_window.orderBy("_block")).alias(name)
        for name, func in functions.items()
    ]
    # Only a block's first and last groups can span multiple blocks, so this has at most
    # two rows per block and is safe to broadcast.
    carry_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*[func.summary.alias(name) for name, func in functions.items()])
        .select(*block_keys, *carries, F.count("*").over(key_window).alias("_blocks"))
        .filter(F.col("_blocks") > 1)
        .select(F.struct(*block_keys, *functions).alias("_carry"))
    )
    carry = F.col("_carry")
    block_window = Window.partitionBy(*block_keys).orderBy("_position")
    join_condition = [F.col(key).eqNullSafe(carry[key]) for key in block_keys]
    return blocks_df.join(F.broadcast(carry_df), join_condition, "left").select(
        *df.columns,
        *[
            func.combine(func.within(block_window), carry[name]).alias(name)
            for name, func in functions.items()
        ],
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
