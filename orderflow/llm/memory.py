"""Utilities for limiting executor off-heap memory usage.

Spark reuses Python workers across tasks, and NumPy, Arrow and the tokenizer each retain freed
memory. Unless it is released, a worker grows to the combined peak usage of every operator it has run.
The JVM also retains several buffers, each as large as the largest Arrow batch it has sent.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_CONF = {BATCH_BYTES_SETTING: "1m"}

Item = TypeVar("Item")


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Spark reads the setting at execution time, so it must stay set until lazy results are evaluated.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_CONF[BATCH_BYTES_SETTING])


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_releasing_memory(items: Iterable[Item]) -> Iterator[Item]:
    """Yield ``items`` unchanged, releasing freed memory before each item and after the last."""
    for item in items:
        release_memory()
        yield item
    release_memory()
