"""Replay retained records to streaming jobs in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.files import FileSystem
from orderflow.functions.times import floor_to, micros

_DELIVERY = "delivery"


def arrival_slot(interval: str) -> Column:
    """Return a replay batch id that buckets records into epoch-aligned intervals of arrival time."""
    return floor_to(F.unix_micros("arrived_at"), micros(interval))


class Replay:
    """Publishes retained records to file-backed topics one batch at a time.

    Records are staged once, in parallel, partitioned by the integer ``batch_id_col`` expression.
    Moving a partition directory into its topic is atomic, so it becomes exactly one micro-batch
    regardless of how many files it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Mapping[str, DataFrame],
        batch_id_col: Column,
    ):
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._waiting: dict[int, list[str]] = {}
        for name, records in topics.items():
            staging_path = f"{folder}/waiting/{name}"
            records.withColumn(_DELIVERY, batch_id_col).write.partitionBy(
                _DELIVERY
            ).parquet(staging_path)
            self._files.make_folder(self.topic(name))
            for batch_id in self._files.partition_numbers(staging_path, _DELIVERY):
                self._waiting.setdefault(batch_id, []).append(name)

    def topic(self, name: str) -> str:
        """Return the directory that records for topic ``name`` are published to."""
        return f"{self._folder}/delivered/{name}"

    def deliver(self, batch_id: int) -> None:
        partition = f"{_DELIVERY}={batch_id}"
        for name in self._waiting.pop(batch_id, []):
            self._files.move(
                f"{self._folder}/waiting/{name}/{partition}",
                f"{self.topic(name)}/{partition}",
            )

    def deliveries(self) -> Iterator[int]:
        """Publish the pending batches in ascending order, yielding the batch id after each."""
        for batch_id in sorted(self._waiting):
            self.deliver(batch_id)
            yield batch_id

    def feed(self, query: StreamingQuery) -> None:
        """Replay each batch through a running single-topic query, then stop the query.

        A multi-topic query lists its sources at different times, so it should instead be run to
        completion once per iteration of :meth:`deliveries`.
        """
        try:
            for _ in self.deliveries():
                query.processAllAvailable()
        finally:
            query.stop()
