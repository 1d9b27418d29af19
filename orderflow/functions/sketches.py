"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG2_REGISTERS
    )
