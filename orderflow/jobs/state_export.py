"""Export state store contents from the checkpoints of the stopped metrics and enrichment jobs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.files import FileSystem
from orderflow.functions import money
from orderflow.functions.times import interval
from orderflow.sinks.batch_table import BatchTable
from orderflow.streaming.runtime import TableOutputSettings, fixed_settings

_STATE_SCHEMA = "state_kind string, held_key string, held_time timestamp, mark_time timestamp, order_count bigint, revenue double"


@dataclass(frozen=True, kw_only=True)
class StateExportSettings(TableOutputSettings):
    """Settings for exporting streaming state. The checkpoints are not modified, so both jobs can resume.

    metrics_checkpoint: the checkpoint directory of the metrics job.
    enrichment_checkpoint: the checkpoint directory of the enrichment job.
    """

    metrics_checkpoint: str
    enrichment_checkpoint: str


def held_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest state export."""
    return _state_table(spark, output_dir).read_newest()


def export_state(spark: SparkSession, settings: StateExportSettings) -> DataFrame:
    """Write and return the open window totals and buffered orders and payments, each with its job's watermark.

    ``held_key`` and ``held_time`` are a total's user and window start, or a record's order id and event
    time. State expired by the watermark is excluded, even if Spark has not evicted it yet.
    """
    state = spark.createDataFrame([], _STATE_SCHEMA)
    for df in (
        *_read_open_window_totals(spark, settings.metrics_checkpoint),
        *_waiting(spark, settings.enrichment_checkpoint),
    ):
        state = state.unionByName(df, allowMissingColumns=True)
    _state_table(spark, settings.output_dir).append(state)
    return held_state(spark, settings.output_dir)


def _read_open_window_totals(
    spark: SparkSession, checkpoint: str
) -> Iterator[DataFrame]:
    if (watermark := _read_watermark(spark, checkpoint)) is None:
        return
    # The aggregation buffer sums the integer and fractional parts of the revenue separately.
    agg_buffer = F.col("value").cast(
        "struct<orders: bigint, whole: double, fractions: double>"
    )
    totals = spark.read.format("statestore").load(checkpoint)
    yield totals.filter(_is_after(F.col("key.window.end"), watermark)).select(
        *_state_columns("total", "key.user_name", "key.window.start", watermark),
        agg_buffer["orders"].alias("order_count"),
        money.round_to_cents(agg_buffer["whole"] + agg_buffer["fractions"]).alias(
            "revenue"
        ),
    )


def _waiting(spark: SparkSession, checkpoint: str) -> Iterator[DataFrame]:
    if (watermark := _read_watermark(spark, checkpoint)) is None:
        return
    join_bound = fixed_settings(spark, checkpoint)["join_bound"]
    for side, kind, retention in (
        ("left", "order", join_bound),
        ("right", "payment", "0 seconds"),
    ):
        # Reading with the joinSide option would also rebuild the count store and look up each record by key.
        join_state = (
            spark.read.format("statestore")
            .option("storeName", f"{side}-keyWithIndexToValue")
            .load(checkpoint)
        )
        time_col = f"value.{kind}_time"
        # The order id is the first join key.
        unexpired = join_state.filter(
            _is_after(F.col(time_col) + interval(retention), watermark)
        )
        yield unexpired.select(
            *_state_columns(kind, "key.field0", time_col, watermark)
        ).distinct()


def _read_watermark(spark: SparkSession, checkpoint: str) -> Column | None:
    """Return the watermark the job would resume with: a null column if unset, or None if no batch has committed."""
    fs = FileSystem(spark, checkpoint)
    commits_dir = f"{checkpoint}/commits"
    if not fs.exists(commits_dir):
        raise FileNotFoundError(f"{checkpoint} is not the checkpoint of a stream")
    batch_ids = [int(name) for name in fs.names(commits_dir) if name.isdigit()]
    if not batch_ids:
        return None
    watermark_ms = json.loads(
        fs.read_text(f"{commits_dir}/{max(batch_ids)}").splitlines()[1]
    )["nextBatchWatermarkMs"]
    return F.timestamp_millis(F.lit(watermark_ms or None).cast("bigint"))


def _is_after(timestamp: Column, watermark: Column) -> Column:
    return watermark.isNull() | (timestamp > watermark)


def _state_columns(
    kind: str, key_col: str, time_col: str, watermark: Column
) -> list[Column]:
    columns = {
        "state_kind": F.lit(kind),
        "held_key": F.col(key_col),
        "held_time": F.col(time_col),
        "mark_time": watermark,
    }
    return [value.alias(name) for name, value in columns.items()]


def _state_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/held_state", _STATE_SCHEMA)
