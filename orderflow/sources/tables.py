"""Read tables from a data directory using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.sinks.history import REVISION_SCHEMA
from orderflow.sources.topics import RECORD_SCHEMA

ORDER_SCHEMA = "order_id string, user_name string, item string, quantity int, price double, event_time timestamp"
POSITIONED_ORDER_SCHEMA = f"partition_id bigint, record_offset bigint, {ORDER_SCHEMA}"
PAYMENT_SCHEMA = "payment_id string, order_id string, amount double, status string, event_time timestamp"
OUTBOX_SCHEMA = "outbox_id bigint, producer_id bigint, kind string, payload string, created_at timestamp"

SCHEMAS = {
    "order_topic": RECORD_SCHEMA,
    "payment_topic": RECORD_SCHEMA,
    "event_outbox": OUTBOX_SCHEMA,
    "order_archive": ORDER_SCHEMA,
    "payment_archive": PAYMENT_SCHEMA,
    "order_metrics": f"id bigint, {REVISION_SCHEMA}",
    "menu_prices": "item string, list_price double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived orders and payments."""
    return read_table(spark, data_dir, "order_archive"), read_table(
        spark, data_dir, "payment_archive"
    )


def read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the retained order and payment records, keyed by topic name."""
    return {
        "orders": read_table(spark, data_dir, "order_topic"),
        "payments": read_table(spark, data_dir, "payment_topic"),
    }
