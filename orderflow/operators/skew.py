"""Hot key detection and salted joins.

Adaptive query execution (AQE) does not cover these cases. It is disabled in stateful streams, it
cannot split a join whose other side is an aggregate on the same key, and it detects skew by
compressed size, so a million duplicates of one row look small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.workspace import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.orderflow.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 100_000
_BUCKETS_PER_TASK = 16
_MIN_BUCKETS = 256


@dataclass(frozen=True)
class KeySkew:
    """The distribution of a table's rows over hash buckets of a key. Defaults to no skew.

    ``hot_buckets`` pairs each hot bucket with the number of splits it needs.
    It has at most two entries per shuffle partition, regardless of table size.
    """

    rows: int = 0
    buckets: int = _MIN_BUCKETS
    hot_buckets: Sequence[Sequence[int]] = ()

    @property
    def is_skewed(self) -> bool:
        return bool(self.hot_buckets)

    @property
    def hot_pieces(self) -> int:
        """The total number of tasks needed for the hot buckets."""
        return sum(num_splits for _, num_splits in self.hot_buckets)

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key hashes to a hot bucket."""
        return _hash_bucket(keys, self.buckets).isin(
            [bucket for bucket, _ in self.hot_buckets]
        )

    def pieces(self, keys: Sequence[str]) -> Column:
        """Return the number of splits for a row's key: 1 unless it is hot."""
        splits_by_bucket = F.create_map(
            *[F.lit(number) for entry in self.hot_buckets for number in entry]
        )
        return F.coalesce(splits_by_bucket[_hash_bucket(keys, self.buckets)], F.lit(1))


def measure_skew(df: DataFrame, keys: Sequence[str]) -> KeySkew:
    """Count rows per hash bucket of ``keys``, using one scan of the key columns and a small shuffle.

    A bucket is hot if it exceeds both half the average rows per task and the configured minimum.
    """
    conf = df.sparkSession.conf
    num_tasks = shuffle_partitions(df.sparkSession)
    num_buckets = max(_MIN_BUCKETS, num_tasks * _BUCKETS_PER_TASK)
    counts = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
    total_rows = sum(counts.values())
    threshold = max(
        int(conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))),
        total_rows / (2 * num_tasks),
    )
    hot_buckets = [
        (bucket, math.ceil(count / threshold))
        for bucket, count in counts.items()
        if count > threshold
    ]
    return KeySkew(total_rows, num_buckets, hot_buckets)


def salt_join_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    load: KeySkew,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides as an extra join key that splits the hot keys of ``skewed_df``.

    Each row of ``skewed_df`` gets one salt value, and each row of ``other_df`` is replicated for
    all salt values of its key, so every matching pair still joins exactly once.
    """
    num_salts = load.pieces(keys)
    # Adding the partition ID spreads exact duplicates across salts. Unlike a random number, it
    # stays the same when a failed task is retried.
    salt = F.hash(*skewed_df.columns).cast("bigint") + F.spark_partition_id()
    salted_df = skewed_df.withColumn(salt_col, F.pmod(salt, num_salts).cast("int"))
    return salted_df, other_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: KeySkew | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, which has one row per key, salting the hot keys.

    Pass precomputed skew statistics as ``load`` to avoid an extra scan of ``fact_df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is 'inner' or 'left', not {how!r}")
    load = load or measure_skew(fact_df, keys)
    if not load.is_skewed:
        return fact_df.join(lookup_df, list(keys), how)
    salted_df, replicated_df = salt_join_keys(fact_df, lookup_df, keys, load, "_piece")
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(num_buckets))
