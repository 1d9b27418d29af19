"""Fan out each micro-batch of a stream to multiple sinks."""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderflow.workspace import cached

log = logging.getLogger(__name__)

MAX_TASKS_SETTING = "spark.orderflow.maxBatchTasks"

# Coalesce small batches to avoid writing one tiny file per state partition.
_ROWS_PER_TASK = 50_000
# Up to this many console lines, compression is not worth the Python worker overhead.
_MAX_PLAIN_LINES = 50_000


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch whose rows are cached.

    ``token`` is an idempotency token. It is stable across retries but changes after a replay from
    a new checkpoint, where batch ids restart at 0.
    """

    rows: DataFrame
    id: int
    size: int
    token: str


Sink = Callable[[Batch], object]


def fan_out(stream: DataFrame, *sinks: Sink) -> DataStreamWriter:
    """Return a writer that computes each micro-batch once and passes it to every sink, skipping empty batches.

    If set when the stream starts, ``spark.orderflow.maxBatchTasks`` caps the number of tasks per batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell which stream a batch belongs to; is PYSPARK_PIN_THREAD off?"
            )
        if max_tasks := batch_df.sparkSession.conf.get(MAX_TASKS_SETTING, None):
            batch_df = batch_df.coalesce(int(max_tasks))
        with cached(batch_df):
            if row_count := batch_df.count():
                coalesced_df = batch_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
                for sink in sinks:
                    sink(
                        Batch(
                            coalesced_df, batch_id, row_count, f"{query_id}-{batch_id}"
                        )
                    )
                log.info(
                    "stream %s, batch %d: wrote %d rows", query_id, batch_id, row_count
                )

    return stream.writeStream.foreachBatch(process_batch)


class PrintStats(NamedTuple):
    """The number of rows printed to the console and the sum of their order counts."""

    rows: int
    orders: int


def print_totals(batch: Batch, max_rows: int | None = None) -> PrintStats:
    """Print a batch's totals as JSON lines without truncating values.

    All rows are printed unless ``max_rows`` is set; 0 prints nothing. Rows are fetched one partition
    at a time to limit driver memory use, and large batches are compressed on the executors.
    """
    if max_rows == 0:
        return PrintStats(0, 0)
    print(f"Batch {batch.id}: {batch.size} changed rows")
    as_json = F.to_json(F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    lines = batch.rows.select(as_json.alias("line"), "order_count")
    row_count = batch.size
    if max_rows is not None:
        lines = lines.limit(max_rows)
        row_count = min(row_count, max_rows)
    return (
        _print_plain(lines)
        if row_count <= _MAX_PLAIN_LINES
        else _print_compressed(lines)
    )


def _print_plain(lines: DataFrame) -> PrintStats:
    total_rows = total_orders = 0
    for line, order_count in lines.toLocalIterator():
        print(line)
        total_rows = total_rows + 1
        total_orders = total_orders + order_count
    return PrintStats(total_rows, total_orders)


def _print_compressed(lines: DataFrame) -> PrintStats:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = zlib.compress(
                b"".join(line + b"\n" for line in batch["line"].to_pylist())
            )
            order_count = sum(batch["order_count"].to_pylist())
            yield pa.RecordBatch.from_pydict(
                {"text": [payload], "rows": [batch.num_rows], "orders": [order_count]}
            )

    encoded = lines.withColumn("line", F.col("line").cast("binary"))
    total_rows = total_orders = 0
    for chunk in encoded.mapInArrow(
        compress, "text binary, rows bigint, orders bigint"
    ).toLocalIterator():
        print(zlib.decompress(chunk.text).decode(errors="replace"), end="")
        total_rows = total_rows + chunk.rows
        total_orders = total_orders + chunk.orders
    return PrintStats(total_rows, total_orders)
