"""Write streamed orders to a date-partitioned archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.files import FileSystem
from orderflow.functions.times import utc_date
from orderflow.sinks.fan_out import Batch, fan_out
from orderflow.sources.tables import ORDER_SCHEMA
from orderflow.streaming.runtime import OrderSourceSettings, start_stream

# Key hashes take 8 bytes each, so a batch up to this size broadcasts a few dozen megabytes.
MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True, kw_only=True)
class ArchiveSettings(OrderSourceSettings):
    """Settings for the archiving stream.

    archive_dir: the date-partitioned archive directory, created if missing.
    trigger_interval: long by default, since each batch scans its date partitions and adds files to them.
    """

    stream_name: str = "order_archiving"
    archive_dir: str
    trigger_interval: str = "30 minutes"


def bootstrap_archive(orders: DataFrame, archive_dir: str) -> None:
    """Initialize a date-partitioned archive from historical orders without deduplicating them."""
    dated_orders = orders.withColumns(
        {"is_new": F.lit(False), "event_date": utc_date("event_time")}
    )
    dated_orders.hint("rebalance", "event_date").write.partitionBy(
        "event_date"
    ).parquet(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive. ``is_new`` is true for streamed rows and false for bootstrapped rows."""
    return spark.read.schema(
        f"{ORDER_SCHEMA}, is_new boolean, event_date date"
    ).parquet(archive_dir)


def start_archiving(spark: SparkSession, settings: ArchiveSettings) -> StreamingQuery:
    """Append each streamed order to its date partition unless an identical row already exists.

    This makes writes idempotent across retries, restarts and replays.
    """
    FileSystem(spark, settings.archive_dir).make_folder(settings.archive_dir)

    def append_new_orders(batch: Batch) -> None:
        new_orders = _find_unarchived_orders(
            batch, read_archive(batch.rows.sparkSession, settings.archive_dir)
        )
        new_orders.write.mode("append").partitionBy("event_date").parquet(
            settings.archive_dir
        )

    return start_stream(
        spark, fan_out(settings.orders(spark), append_new_orders), settings, "append"
    )


def _find_unarchived_orders(batch: Batch, archive: DataFrame) -> DataFrame:
    """Return the batch's distinct orders that are not yet archived.

    Scans only the batch's date partitions and, for small batches, shuffles only candidate matches.
    """
    orders = batch.rows.withColumn("event_date", utc_date("event_time"))
    dates = orders.agg(F.collect_set("event_date")).first()[0]
    archived_orders = archive.filter(F.col("event_date").isin(dates))
    if batch.size <= MAX_BROADCAST_ROWS:
        key_hash = F.xxhash64("order_id", "event_time")
        batch_hashes = F.broadcast(orders.select(key_hash.alias("wanted")))
        archived_orders = archived_orders.join(
            batch_hashes, key_hash == F.col("wanted"), "left_semi"
        )
    # groupBy is null-safe and NaN-safe, and partial aggregation merges duplicates before the shuffle.
    return (
        orders.withColumn("is_new", F.lit(True))
        .unionByName(archived_orders.withColumn("is_new", F.lit(False)))
        .groupBy(*orders.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
