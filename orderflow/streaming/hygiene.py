"""Data quality streams that detect malformed records, duplicate orders and price mismatches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.contracts import Contract, ContractSettings
from orderflow.functions.json_text import utf8_text
from orderflow.functions.money import finite_or_null
from orderflow.operators import validation
from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.fan_out import Batch, fan_out
from orderflow.sources.tables import POSITIONED_ORDER_SCHEMA, SCHEMAS
from orderflow.sources.topics import RECORD_SCHEMA, FolderTopic, combine
from orderflow.streaming.first_seen import aggregate_with_new_flag
from orderflow.streaming.runtime import (
    OrderSourceSettings,
    PaymentSourceSettings,
    TableOutputSettings,
    start_appends,
    start_stream,
)

PRICE_TOLERANCE = 0.005


@dataclass(frozen=True, kw_only=True)
class DeadLetterSettings(
    OrderSourceSettings, PaymentSourceSettings, TableOutputSettings, ContractSettings
):
    """Settings for the dead-letter routing stream."""

    stream_name: str = "dead_letters"


@dataclass(frozen=True, kw_only=True)
class DeduplicationSettings(OrderSourceSettings, TableOutputSettings):
    """Settings for the order deduplication stream."""

    stream_name: str = "unique_orders"


@dataclass(frozen=True, kw_only=True)
class PriceCheckSettings(OrderSourceSettings, TableOutputSettings):
    """Settings for the price check stream.

    menu_path: Parquet table of item and list_price, read as of stream startup.
    """

    stream_name: str = "price_check"
    menu_path: str


def dead_letter_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the dead-letter table: a folder topic of the original records plus a ``reason`` column."""
    return BatchTable(
        spark, f"{output_dir}/dead_letters", f"{RECORD_SCHEMA}, reason string"
    )


def valid_records_topic(
    spark: SparkSession, output_dir: str, topic: str
) -> FolderTopic:
    """Return the topic of valid ``orders`` or ``payments`` records for downstream consumers."""
    return FolderTopic(spark, f"{output_dir}/clean/{topic}")


def start_dead_letters(
    spark: SparkSession, settings: DeadLetterSettings
) -> StreamingQuery:
    """Route records unchanged to a clean topic if they satisfy their contract, else to the dead-letter table."""

    def read_and_validate(topic: str, contract: Contract) -> DataFrame:
        records = settings.topic(spark, topic).read_stream()
        validated = validation.validate(
            records, utf8_text(F.col("record_value")), contract
        )
        return validated.select(
            *records.columns, validation.rejection_reason().alias("reason")
        )

    topics = {
        "orders": read_and_validate(settings.orders_topic, settings.order_contract()),
        "payments": read_and_validate(
            settings.payments_topic, settings.payment_contract()
        ),
    }
    dead_letters = dead_letter_table(spark, settings.output_dir).create()
    clean_topics = {
        name: valid_records_topic(spark, settings.output_dir, name).create()
        for name in topics
    }

    def route_batch(batch: Batch) -> None:
        dead_letters.append_if_any(
            batch.rows.filter(F.isnotnull("reason")), batch.token
        )
        for name, topic in clean_topics.items():
            topic.publish(
                batch.rows.filter(F.isnull("reason") & (F.col("topic") == name)),
                batch.token,
            )

    return start_stream(
        spark, fan_out(combine(topics), route_batch), settings, "append"
    )


def unique_orders_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of orders deduplicated by order id."""
    return BatchTable(spark, f"{output_dir}/unique_orders", POSITIONED_ORDER_SCHEMA)


def start_deduplication(
    spark: SparkSession, settings: DeduplicationSettings
) -> StreamingQuery:
    """Deduplicate orders by order id, keeping the first record.

    Records are ordered by arrival time, then partition and offset. Duplicates are dropped however
    late they arrive, so every id stays in state indefinitely.
    """
    orders = settings.orders(spark, "arrived_at", *POSITION_COLUMNS)
    aggregated = aggregate_with_new_flag(
        orders, ["order_id"], first=F.min(F.struct(*orders.drop("order_id").columns))
    )
    first_records = aggregated.filter("is_new").select("order_id", "first.*")
    table = unique_orders_table(spark, settings.output_dir).create()
    writer = fan_out(first_records, lambda batch: table.append(batch.rows, batch.token))
    return start_stream(spark, writer, settings, "update")


def find_price_mismatches(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return orders whose item is not on the menu, or whose price is missing or differs from the list price."""
    price_diff = F.col("price") - F.col("list_price")
    mismatch_reason = (
        F.when(F.isnull("list_price"), "unknown_item")
        .when(finite_or_null(F.col("price")).isNull(), "no_price")
        .when(price_diff < -PRICE_TOLERANCE, "below_list")
        .when(price_diff > PRICE_TOLERANCE, "above_list")
    )
    return (
        orders.join(menu, "item", "left")
        .withColumn("finding", mismatch_reason)
        .filter(F.isnotnull("finding"))
    )


def flagged_orders_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of orders flagged by :func:`find_price_mismatches`, with the list price and reason."""
    schema = f"{POSITIONED_ORDER_SCHEMA}, list_price double, finding string"
    return BatchTable(spark, f"{output_dir}/flagged_orders", schema)


def start_price_check(
    spark: SparkSession, settings: PriceCheckSettings
) -> StreamingQuery:
    """Append orders with an unknown item or a price mismatch to the flagged orders table."""
    menu = spark.read.schema(SCHEMAS["menu_prices"]).parquet(settings.menu_path)
    flagged = find_price_mismatches(settings.orders(spark, *POSITION_COLUMNS), menu)
    return start_appends(
        flagged, flagged_orders_table(spark, settings.output_dir), settings
    )
