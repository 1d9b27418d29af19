"""A Parquet table with one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.ranking import latest_per_key
from orderflow.sinks.batch_table import WRITE_ORDER, BatchTable

# Compaction fan-in. Part of the storage layout: a table must be read with the value it was written with.
FOLD_WIDTH = 32


class KeyedTable:
    """A merge-on-read table: upserts append rows, and reads return the latest row per key.

    Upsert cost scales with the batch size rather than the table size, which matters when a batch
    updates random keys every few seconds. To keep reads fast, tiered compaction merges every 32
    upserts into one segment, every 32 of those into a larger one, and so on. Over a year of
    ten-second batches, a row is rewritten four times and a read merges fewer than 130 segments.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = keys
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._folds = BatchTable(spark, f"{path}/folds", f"{schema}, revisions bigint")

    def create(self) -> KeyedTable:
        """Create the table if it does not exist."""
        self._changes.create()
        self._folds.create()
        return self

    def version(self) -> int:
        """Return the number of committed upserts."""
        return self._changes.last_write()

    def upsert(self, rows: DataFrame, token: str | None = None) -> None:
        """Atomically upsert ``rows``, which must be unique by key. Retrying with the same token is a no-op."""
        version = self._changes.append(rows, token)
        if version % FOLD_WIDTH == 0:
            self._folds.append(
                self._merge(version - _compaction_span(version), version),
                f"fold-{version}",
                version,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key, with its upsert count in ``revisions``."""
        return self._merge(0, self.version())

    def _merge(self, start_version: int, end_version: int) -> DataFrame:
        """Merge the upserts in ``(start_version, end_version]``, reading as few segments as possible."""
        available_compactions = set(self._folds.writes())
        compacted_versions, change_versions = [], []
        while end_version > start_version:
            if end_version in available_compactions:
                compacted_versions.append(end_version)
                end_version -= _compaction_span(end_version)
            else:
                change_versions.append(end_version)
                end_version -= 1
        df = self._changes.read(change_versions).withColumn(
            "revisions", F.lit(1).cast("bigint")
        )
        if compacted_versions:
            df = df.unionByName(self._folds.read(compacted_versions))
        if len(compacted_versions) + len(change_versions) > 1:
            df = latest_per_key(
                df, self._keys, [WRITE_ORDER], revisions=F.sum("revisions")
            )
        return df.drop(WRITE_ORDER)


def _compaction_span(version: int) -> int:
    """Return the number of upserts covered by the compaction at this version."""
    span = 1
    while version % (span * FOLD_WIDTH) == 0:
        span *= FOLD_WIDTH
    return span
