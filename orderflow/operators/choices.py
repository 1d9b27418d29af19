"""Compare several candidate values of a setting in a single pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_setting_values(
    df: DataFrame,
    setting: str,
    values: Sequence[int],
    metrics_fn: Callable[[int], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``setting`` value with its metrics aggregated over ``df``, even if ``df`` is empty."""
    results = [
        F.struct(
            F.lit(value).alias(setting),
            *[metric.alias(name) for name, metric in metrics_fn(value).items()],
        )
        for value in values
    ]
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
