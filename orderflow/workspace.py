"""Spark session helpers for configuration, caching and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CACHE_CONF = {
    # Cached data is short-lived and mostly high-cardinality text, so compression only adds overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce partitions, or even a tiny aggregate is cached, read and written with every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    That directory must be configured, except in local mode, which falls back to a temporary one.
    """
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fail if the path exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage, truncating their lineage."""
    return write_table(rows, scratch_folder(rows.sparkSession, prefix))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike the Parquet round trip in :func:`materialize`, this keeps partitioning and order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = _shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    with session_conf(rows.sparkSession, _CACHE_CONF):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-"))
    return sc.getCheckpointDir()
