"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluates ``value`` once per row regardless of downstream filters.

    Catalyst's predicate pushdown inlines a projected expression into every pushed filter, which
    would parse a payload once per predicate. Filters on a generator's output are not pushed down.
    The value is projected first because a generator may interpret it instead of using codegen.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
