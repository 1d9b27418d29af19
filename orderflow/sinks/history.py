"""Metrics history sink that stores every revision of each window total and quarantines invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import STORED_TYPE
from orderflow.operators import constraints
from orderflow.operators.windows import TOTAL_KEY, TOTAL_SCHEMA
from orderflow.sinks.batch_table import BatchTable, new_write_token, resolve_write_order
from orderflow.sinks.folded_table import FoldedTable

REVISION_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_name string, order_count bigint, "
    f"revenue {STORED_TYPE}, written_at timestamp"
)
QUARANTINE_SCHEMA = f"{TOTAL_SCHEMA}, reasons array<string>, written_at timestamp"
# Compact every twenty minutes, assuming ten-second batches.
DEFAULT_FOLD_EVERY = 120


def quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of totals that violate the metrics table's constraints, with rejection reasons."""
    return BatchTable(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, number_column="id"
    )


def with_write_time(df: DataFrame) -> DataFrame:
    """Add a ``written_at`` column with the current timestamp."""
    return df.withColumn("written_at", F.current_timestamp())


class MetricsHistory:
    """An append-only log of running totals under ``folder``.

    Each (window, user) key appears once per write that changed it, so summing the log overcounts.
    The write number is the revision ``id``, and the highest id identifies the current total.
    Data is compacted by date every ``fold_every`` writes, so a read opens at most that many write partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold_every: int | None = DEFAULT_FOLD_EVERY,
    ):
        self._fold_every = fold_every
        self.revisions = FoldedTable(
            spark, f"{folder}/history", f"{REVISION_SCHEMA}, own_id bigint", "id"
        )
        self.quarantine = quarantine_table(spark, folder)

    def create(self) -> MetricsHistory:
        """Create the revisions and quarantine tables if they do not exist."""
        self.revisions.create()
        self.quarantine.create()
        return self

    def append(self, totals: DataFrame, token: str | None = None) -> None:
        """Append valid totals and quarantine the rest. ``totals`` should be cached.

        Files are sorted by window and user, so lookups can use Parquet statistics for data skipping.
        """
        token = token or new_write_token()
        number = resolve_write_order([self.revisions, self.quarantine], token)
        accepted, rejected = constraints.split(with_write_time(totals))
        accepted = accepted.withColumn("own_id", F.lit(None)).sortWithinPartitions(
            *TOTAL_KEY
        )
        self.revisions.append(accepted, token, number)
        self.quarantine.append_if_any(rejected, token, number)
        if self._fold_every and number % self._fold_every == 0:
            self.revisions.fold(number)

    def load(self, revisions: DataFrame, number: int) -> None:
        """Import revisions from another history as write ``number``, preserving their ids and write times.

        Reloading the same number is a no-op. Imported ids may not match the write numbers, so a loaded
        history is for serving only and a stream should not append to it.
        """
        if number > self.last_id() + 1:
            raise ValueError(
                f"write {number} would leave a gap after write {self.last_id()}"
            )
        if number > self.revisions.folded_through():
            self.revisions.append(
                revisions.withColumnRenamed("id", "own_id"), f"load-{number}", number
            )

    def last_id(self) -> int:
        """Return the write number of the latest revisions, or 0 if there are none."""
        return self.revisions.last_write()

    def read(self) -> DataFrame:
        """Read stored revisions in the serving reports' input schema, with ``window_date`` and ``is_folded``."""
        return (
            self.revisions.read_by_date()
            .withColumn("id", F.coalesce("own_id", "id"))
            .drop("own_id")
        )

    def read_with_quarantine(self) -> DataFrame:
        """Read stored and quarantined revisions, distinguished by ``is_stored``, with revenue as a double."""
        stored = self.read().drop("window_date", "is_folded")
        stored = stored.withColumns(
            {"revenue": F.col("revenue").cast("double"), "is_stored": F.lit(True)}
        )
        rejected = self.quarantine.read().drop("reasons")
        return stored.unionByName(rejected.withColumn("is_stored", F.lit(False)))
