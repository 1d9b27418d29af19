"""Audits of raw topic records: partition load, offset gaps, record keys and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.functions import json_text
from orderflow.operators import codec, validation
from orderflow.operators.constraints import user_fits
from orderflow.operators.skew import salted_lookup_join
from orderflow.sources.topics import combine
from orderflow.workspace import materialize

_PARTITION = ("topic", "partition_id")


def partition_load(records: DataFrame) -> DataFrame:
    """Return the record count, payload bytes and offset range per topic partition."""
    partition_stats = records.groupBy(*_PARTITION).agg(
        F.count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.coalesce(F.sum(F.length("record_value")), F.lit(0)).alias("value_bytes"),
        F.max("record_time").alias("newest_time"),
    )
    topic_total = F.sum("record_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn(
        "record_share", F.col("record_count") / topic_total
    )


def offset_gaps(records: DataFrame, log2_block_size: int = 18) -> DataFrame:
    """Find missing offset ranges between the records of each partition.

    One partition may hold a third of a topic, so it is split into blocks of ``2 ** log2_block_size``
    offsets. Gaps are detected within each block, then across block boundaries.
    """
    positions = records.select(
        *_PARTITION,
        "record_offset",
        "record_time",
        F.shiftright("record_offset", log2_block_size).alias("block"),
    )
    offset = F.col("record_offset")
    time = F.col("record_time")
    record_ranges = positions.withColumns(
        {
            "first_offset": offset,
            "first_time": time,
            "last_offset": offset,
            "last_time": time,
        }
    )
    block_ranges = positions.groupBy(*_PARTITION, "block").agg(
        F.min(offset).alias("first_offset"),
        F.min_by(time, offset).alias("first_time"),
        F.max(offset).alias("last_offset"),
        F.max_by(time, offset).alias("last_time"),
    )
    return _gaps_between(record_ranges, [*_PARTITION, "block"]).unionByName(
        _gaps_between(block_ranges, _PARTITION)
    )


def _gaps_between(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    first_missing = F.lag("last_offset").over(offset_window) + 1
    return offset_ranges.select(
        *_PARTITION,
        first_missing.alias("first_missing"),
        (F.col("first_offset") - 1).alias("last_missing"),
        (F.col("first_offset") - first_missing).alias("missing_count"),
        F.lag("last_time").over(offset_window).alias("time_before"),
        F.col("first_time").alias("time_after"),
    ).filter(F.col("missing_count") > 0)


def key_audit(order_records: DataFrame, payment_records: DataFrame) -> DataFrame:
    """Find records not keyed by their order id and payments not co-partitioned with their order."""
    metadata_cols = (*codec.POSITION_COLUMNS, "record_key")
    decoded = combine(
        {
            "orders": codec.decode_orders(order_records, metadata_cols).select(
                *metadata_cols, "order_id"
            ),
            "payments": codec.decode_payments(payment_records, metadata_cols).select(
                *metadata_cols, "order_id"
            ),
        }
    )
    key = F.col("record_key")
    key_finding = F.when(key.isNull(), "no_key").when(
        key != F.col("order_id").cast("binary"), "wrong_key"
    )
    records = materialize(
        decoded.select(
            "topic", *codec.POSITION_COLUMNS, key_finding.alias("finding"), "order_id"
        ),
        "keys",
    )

    # The size of each collected set is bounded by the topic's partition count.
    order_partitions = (
        records.filter(F.col("topic") == "orders")
        .groupBy("order_id")
        .agg(F.collect_set("partition_id").alias("order_partitions"))
    )
    misrouted_payments = (
        salted_lookup_join(
            records.filter(F.col("topic") == "payments"), order_partitions, ["order_id"]
        )
        .filter(~F.array_contains("order_partitions", F.col("partition_id")))
        .withColumn("finding", F.lit("other_partition"))
    )
    return records.filter(F.isnotnull("finding")).unionByName(
        misrouted_payments.select(*records.columns)
    )


def field_profile(
    records: DataFrame,
    contracts_by_topic: Mapping[str, contracts.Contract] = contracts.BY_TOPIC,
) -> DataFrame:
    """Profile each topic's top-level fields and JSON types, with counts and first and last seen times."""
    is_declared = F.coalesce(
        *[
            F.when(
                F.col("topic") == topic, F.col("field_name").isin(contract.field_names)
            )
            for topic, contract in contracts_by_topic.items()
        ],
        F.lit(False),
    )
    return (
        records.withColumn(
            "document",
            json_text.parse_strictly(json_text.utf8_text(F.col("record_value"))),
        )
        .select(
            "topic",
            "record_time",
            F.explode(json_text.object_entries(F.col("document"))).alias(
                "field_name", "value"
            ),
        )
        .groupBy("topic", "field_name", json_text.json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .withColumn("is_declared", is_declared)
    )


def reader_gaps(
    order_records: DataFrame, contract: contracts.Contract = contracts.ORDER
) -> DataFrame:
    """Count records by contract validity, lenient parse result and metrics table constraint to expose mismatches."""
    validated = validation.validate(
        order_records, json_text.utf8_text(F.col("record_value")), contract
    )
    schema = contract.reader_schema
    decoded = codec.try_decode(
        validated, schema, "order_id", [validation.is_valid().alias("is_valid")]
    )
    has_null = F.greatest(*[F.isnull(column) for column in codec.column_names(schema)])
    read_result = (
        F.when(~F.col("is_kept"), "dropped")
        .when(has_null, "partial")
        .otherwise("complete")
    )
    return decoded.groupBy(
        "is_valid",
        read_result.alias("read_result"),
        (F.col("is_kept") & user_fits()).alias("user_fits"),
    ).agg(F.count("*").alias("record_count"))
