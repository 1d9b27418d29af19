"""Interval joins on equal keys and a time range, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import SECOND, floor_to, interval, micros
from orderflow.operators.windows import with_optional_watermark

# Time slice width in multiples of the join bound. One right row in eight is replicated to a second slice.
_BOUNDS_PER_SLICE = 8
# Offset between the slices of consecutive left salt buckets in a grid join, in multiples of the join bound.
_BOUNDS_PER_STAGGER = 4


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    bound: str,
    how: str = "inner",
    lateness: str | None = None,
) -> DataFrame:
    """Join rows with equal keys where ``left_time <= right_time <= left_time + bound``.

    The two sides must have no column names in common other than ``keys``. Null keys never match.

    Time is bucketed into slices that act as an extra join key. This spreads a hot key across tasks,
    and compares each row only with rows close in time rather than with the key's full history.
    """
    slice_width = max(micros(bound) * _BOUNDS_PER_SLICE, SECOND)
    first_slice = floor_to(F.unix_micros(right_time) - micros(bound), slice_width)
    last_slice = floor_to(F.unix_micros(right_time), slice_width)
    first_key, last_key = (
        _right_join_key(keys, start) for start in (first_slice, last_slice)
    )
    right_keys = F.when(first_slice == last_slice, F.array(last_key)).otherwise(
        F.array(first_key, last_key)
    )
    left_slice = floor_to(F.unix_micros(left_time), slice_width)
    left = with_optional_watermark(left, left_time, lateness)
    right = with_optional_watermark(right, right_time, lateness)
    return _join_time_slices(
        left,
        left_slice,
        right,
        right_keys,
        keys,
        _is_within_bound(left_time, right_time, bound),
        how,
    )


def grid_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    bound: str,
    num_salts: int,
    how: str = "inner",
    lateness: str | None = None,
) -> DataFrame:
    """Like :func:`interval_join`, but salt every key into ``num_salts`` buckets per side and add ``right_piece``.

    This needs no skew measurement, so it also spreads a key that becomes hot while a stream runs. Rows
    are salted by a hash of their columns and replicated exactly ``num_salts`` times: once per bucket of
    the other side. A left join emits a left row as unmatched separately for each right bucket with no match.

    Each left bucket has its own staggered slice boundaries. A left row whose interval would cross a
    boundary moves to the next bucket, so no right row is needed in two slices of the same bucket.
    """
    if num_salts < 1:
        raise ValueError("a grid needs at least one piece")
    stagger = max(micros(bound) * _BOUNDS_PER_STAGGER, SECOND)

    def get_slice(time: Column, salt: Column) -> Column:
        return (
            floor_to(time, stagger * num_salts, salt.cast("bigint") * stagger)
            if num_salts > 1
            else F.lit(0)
        )

    start = F.unix_micros(left_time)
    left_salt = F.pmod(F.xxhash64(*left.columns), F.lit(num_salts))
    fits_in_slice = get_slice(start, left_salt) == get_slice(
        start + micros(bound), left_salt
    )
    left_slice = get_slice(
        start, F.when(fits_in_slice, left_salt).otherwise(left_salt + 1)
    )
    left = with_optional_watermark(left, left_time, lateness).withColumn(
        "right_piece", F.explode(F.lit(list(range(num_salts))))
    )
    right_salt = F.pmod(F.xxhash64(*right.columns), F.lit(num_salts)).cast("int")
    right = with_optional_watermark(right, right_time, lateness).withColumn(
        "right_piece", right_salt
    )
    salted_keys = [*keys, "right_piece"]
    right_keys = F.array(
        *[
            _right_join_key(
                salted_keys, get_slice(F.unix_micros(right_time), F.lit(salt))
            )
            for salt in range(num_salts)
        ]
    )
    return _join_time_slices(
        left,
        left_slice,
        right,
        right_keys,
        salted_keys,
        _is_within_bound(left_time, right_time, bound),
        how,
    )


def prune_redundant_events(df: DataFrame, time_col: str, bound: str) -> DataFrame:
    """Shrink a join input without changing which distinct rows match.

    For rows that differ only in time, keep the first and last in each time bucket of length ``bound``.
    An interval of that length that contains any row of a bucket also contains one of those two.
    """
    group_columns = [name for name in df.columns if name != time_col]
    time_bucket = floor_to(F.unix_micros(time_col), max(micros(bound), 1))
    endpoints = df.groupBy(*group_columns, time_bucket).agg(
        F.array(F.min(time_col), F.max(time_col)).alias("_ends")
    )
    return endpoints.select(
        *group_columns, F.explode(F.array_distinct("_ends")).alias(time_col)
    )


def _is_within_bound(left_time: str, right_time: str, bound: str) -> Column:
    return F.col(right_time).between(
        F.col(left_time), F.col(left_time) + interval(bound)
    )


def _right_join_key(keys: Sequence[str], time_slice: Column) -> Column:
    # Pass the right keys through the generator. Otherwise the join's not-null filter would be
    # pushed below the watermark, and rows with a null key would no longer advance event time.
    return F.struct(
        *[F.col(key).alias(f"_right_{key}") for key in keys],
        time_slice.alias("_right_slice"),
    )


def _join_time_slices(
    left: DataFrame,
    left_slice: Column,
    right: DataFrame,
    right_keys: Column,
    keys: Sequence[str],
    time_condition: Column,
    how: str,
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"an interval join is 'inner' or 'left', not {how!r}")
    if not keys:
        raise ValueError("an interval join needs at least one key")
    right_columns = [name for name in right.columns if name not in keys]
    conditions = [
        *(F.col(key) == F.col(f"_right_{key}") for key in keys),
        F.col("_slice") == F.col("_right_slice"),
        time_condition,
    ]
    replicated_right = right.select(*right_columns, F.inline(right_keys))
    joined = left.withColumn("_slice", left_slice).join(
        replicated_right, conditions, how
    )
    return joined.select(*left.columns, *right_columns)
