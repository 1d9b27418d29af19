"""Flag the keys of a streaming aggregation that first appear in the current batch.

``dropDuplicates`` also detects new keys, but it shuffles every duplicate of a key to one task and keeps
an arbitrary row. An aggregation merges duplicates before the shuffle and controls which row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per key and add ``is_new``, true only in the batch where the key first appears.

    In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
    )
