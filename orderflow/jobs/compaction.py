"""Compaction for the append-only logs: the metrics history and keyed topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import utc_date
from orderflow.operators.ranking import latest_per_key
from orderflow.operators.windows import TOTAL_KEY
from orderflow.reports.history import current_totals
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.history import REVISION_SCHEMA, MetricsHistory
from orderflow.sources.topics import RECORD_SCHEMA, TopicSettings
from orderflow.streaming.metrics import HistorySettings, read_history
from orderflow.streaming.runtime import TableOutputSettings


@dataclass(frozen=True, kw_only=True)
class TopicCompactionSettings(TopicSettings, TableOutputSettings):
    """Settings for compacting a topic into a snapshot.

    source_topic: the topic to compact; the source is not modified.
    """

    source_topic: str


@dataclass(frozen=True, kw_only=True)
class HistoryCompactionSettings(TableOutputSettings):
    """Settings for small-file compaction of the metrics history. The metrics job must not compact it concurrently.

    fold_through: the number of the last batch to compact; defaults to the latest.
    """

    fold_through: int | None = None


def run_history_fold(spark: SparkSession, settings: HistoryCompactionSettings) -> None:
    """Compact the history's small files by window date to keep lookups fast, preserving every revision."""
    MetricsHistory(spark, settings.output_dir).revisions.fold(settings.fold_through)


def run_history_compaction(spark: SparkSession, settings: HistorySettings) -> DataFrame:
    """Write the current totals alongside the metrics history, partitioned by date."""
    return compact_history(read_history(spark, settings), settings.output_dir)


def run_topic_compaction(
    spark: SparkSession, settings: TopicCompactionSettings
) -> DataFrame:
    """Write a topic snapshot containing only the latest record per key."""
    return compact_topic(
        settings.topic(spark, settings.source_topic).read(), settings.output_dir
    )


def compact_history(history: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the current total and revision count for each window and user."""
    table = _compacted_history_table(history.sparkSession, output_dir)
    totals = current_totals(history, revisions=F.count("*")).withColumn(
        "window_date", utc_date("window_start")
    )
    table.append(
        totals.hint("rebalance", "window_date").sortWithinPartitions(
            "window_date", *TOTAL_KEY
        )
    )
    return table.read_newest()


def read_compacted_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest compaction output. Filtering on ``window_date`` enables partition pruning."""
    return _compacted_history_table(spark, output_dir).read_newest()


def keyless_records_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of null-key records excluded from each topic compaction."""
    return BatchTable(spark, f"{output_dir}/keyless", RECORD_SCHEMA)


def compact_topic(records: DataFrame, output_dir: str) -> DataFrame:
    """Write and return a snapshot of the latest record per key and partition.

    Records are ordered by offset or, in a folder topic without offsets, by arrival time and then record time.
    A null value is a tombstone that deletes its key. Null-key records cannot be compacted and are stored separately.
    """
    spark = records.sparkSession
    snapshot = BatchTable(
        spark, f"{output_dir}/snapshot", f"{RECORD_SCHEMA}, superseded bigint"
    )
    keyless_records_table(spark, output_dir).append(
        records.filter(F.isnull("record_key"))
    )
    latest_records = latest_per_key(
        records.filter(F.isnotnull("record_key")),
        ["record_key", "partition_id"],
        ["record_offset", "arrived_at", "record_time"],
        superseded=F.count("*") - 1,
    )
    snapshot.append(latest_records.filter(F.isnotnull("record_value")))
    return snapshot.read_newest()


def _compacted_history_table(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = f"id bigint, {REVISION_SCHEMA}, revisions bigint, window_date date"
    return BatchTable(
        spark, f"{output_dir}/compacted_history", schema, partition_by=["window_date"]
    )
