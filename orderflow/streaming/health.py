"""Persist progress metrics for each micro-batch."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from orderflow.files import FileSystem
from orderflow.functions.times import SECOND, floor_to, micros

_STORED_SCHEMA = (
    "stream_id string, stream_name string, batch_id bigint, started_at timestamp, input_rows bigint, "
    "late_records bigint, state_inputs_dropped bigint, state_rows bigint, state_rows_evicted bigint, "
    "state_bytes bigint, newest_event_time timestamp, watermark timestamp, duration_ms bigint, "
    "ended_windows array<struct<end_micros: bigint, records: bigint>>"
)
# Record counts are exact as long as a batch touches at most this many windows.
_MAX_OBSERVED_WINDOWS = 10_000


def observe_windows(records: DataFrame, window_duration: str) -> DataFrame:
    """Add an observed metric of per-window record counts, which the health log uses to count late records."""
    window_end = floor_to(
        F.unix_micros("event_time"), micros(window_duration)
    ) + micros(window_duration)
    counts = F.call_function(
        "approx_top_k",
        window_end,
        F.lit(_MAX_OBSERVED_WINDOWS),
        F.lit(_MAX_OBSERVED_WINDOWS),
    )
    return records.observe("windows", F.to_json(counts).alias("counts"))


def observe_replication_factor(
    records: DataFrame, replication_factor: int
) -> DataFrame:
    """Add an observed metric for the number of state rows per input record."""
    return records.observe("copies", F.lit(replication_factor).alias("per_record"))


class HealthLog:
    """A JSON Lines log of streaming query progress, written without running a Spark job.

    Updated by ``await_streams``. ``state_inputs_dropped`` is Spark's count of rows dropped by the
    watermark: partial aggregates, or replicated records in the salted join. ``late_records`` counts
    the input records themselves for the metrics job and the joins, and is null for other streams.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._files.make_folder(folder)
        self._last_recorded: dict[str, int] = {}

    def record(self, query: StreamingQuery) -> None:
        """Write metrics for the batches that this query run has completed since the last call."""
        last_batch_id = self._last_recorded.get(query.runId, -1)
        batches = [
            progress
            for progress in query.recentProgress
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs
        ]
        if batches:
            lines = "".join(
                json.dumps(_extract_progress_metrics(progress)) + "\n"
                for progress in batches
            )
            self._files.write_text(
                f"{self._folder}/{query.runId}-{batches[0].batchId}.json", lines
            )
            self._last_recorded[query.runId] = batches[-1].batchId

    def read(self) -> DataFrame:
        """Return one row of metrics per stream and batch."""
        # Spark drops late input using the previous batch's watermark.
        previous_watermark = F.lag("watermark").over(
            Window.partitionBy("stream_id").orderBy("batch_id")
        )
        closed_windows = F.filter(
            "ended_windows",
            lambda window: window["end_micros"] <= F.unix_micros("closed_by"),
        )
        late_count = F.aggregate(
            closed_windows["records"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return (
            self._spark.read.schema(_STORED_SCHEMA)
            .json(self._folder)
            .withColumn("closed_by", previous_watermark)
            .withColumn("late_records", F.coalesce("late_records", late_count))
            .drop("stream_id", "ended_windows", "closed_by")
        )


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict:
    state_operators = progress.stateOperators
    observed = progress.observedMetrics
    dropped_count = sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    )
    return {
        "stream_id": str(progress.id),
        "stream_name": progress.name,
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "late_records": (
            dropped_count // observed["copies"]["per_record"]
            if "copies" in observed
            else None
        ),
        "ended_windows": (
            _find_expired_windows(progress) if "windows" in observed else None
        ),
        "state_inputs_dropped": dropped_count,
        "state_rows": sum(operator.numRowsTotal for operator in state_operators),
        "state_rows_evicted": sum(
            operator.numRowsRemoved for operator in state_operators
        ),
        "state_bytes": sum(operator.memoryUsedBytes for operator in state_operators),
        "newest_event_time": progress.eventTime.get("max"),
        "watermark": progress.eventTime.get("watermark"),
        "duration_ms": progress.durationMs["triggerExecution"],
    }


def _find_expired_windows(progress: StreamingQueryProgress) -> list[dict]:
    """Return the windows that received records in this batch but end at or before the watermark."""
    if "watermark" not in progress.eventTime:
        return []
    watermark = round(
        datetime.fromisoformat(progress.eventTime["watermark"]).timestamp() * SECOND
    )
    counts = json.loads(progress.observedMetrics["windows"]["counts"])
    return [
        {"end_micros": entry["item"], "records": entry["count"]}
        for entry in counts
        if entry["item"] <= watermark
    ]
