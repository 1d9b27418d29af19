"""Validate outbox events and publish them to their topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contracts import ContractSettings
from orderflow.files import FileSystem
from orderflow.operators import validation
from orderflow.operators.skew import salted_lookup_join
from orderflow.sinks.batch_table import BatchTable, new_write_token
from orderflow.sources.tables import OUTBOX_SCHEMA
from orderflow.sources.topics import (
    FolderTopic,
    Topic,
    TopicSettings,
    with_record_defaults,
)
from orderflow.streaming.runtime import TableOutputSettings
from orderflow.workspace import cached, materialize, session_conf

_REJECTED = "rejected"
_VIOLATIONS = "violations array<struct<field_name: string, rule_name: string>>"
_PRODUCER_SCHEMA = (
    "producer_id bigint, orders_published bigint, payments_published bigint, stopped_at_id bigint, "
    "withheld bigint, broken_rule string"
)


@dataclass(frozen=True, kw_only=True)
class PublishSettings(TopicSettings, ContractSettings, TableOutputSettings):
    """Settings for the outbox publisher.

    outbox_path: Parquet table of pending events.
    orders_topic: the topic for raw order records.
    payments_topic: the topic for raw payment records.
    run_id: reuse the id of an interrupted run to resume it without duplicate writes to file-based sinks.
    """

    outbox_path: str
    orders_topic: str = "orders"
    payments_topic: str = "payments"
    run_id: str | None = None

    def topics(self, spark: SparkSession) -> dict[str, Topic]:
        """Return the destination topic for each event kind."""
        return {
            "order": self.topic(spark, self.orders_topic),
            "payment": self.topic(spark, self.payments_topic),
        }


def rejected_events_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of invalid outbox rows, unchanged, with their primary rejection reason and all violations."""
    return BatchTable(
        spark,
        f"{output_dir}/rejected_events",
        f"{OUTBOX_SCHEMA}, reason string, {_VIOLATIONS}",
    )


def producer_stops_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of per-producer progress for each strict run."""
    return BatchTable(spark, f"{output_dir}/producer_stops", _PRODUCER_SCHEMA)


def validate_events(outbox: DataFrame, settings: ContractSettings) -> DataFrame:
    """Validate outbox rows, adding ``violations``, ``reason`` (null if valid) and ``order_id`` columns."""
    contracts_by_kind = {
        "order": settings.order_contract(),
        "payment": settings.payment_contract(),
    }
    return validation.validate_by_kind(
        outbox, F.col("payload"), F.col("kind"), contracts_by_kind
    ).select(
        *outbox.columns,
        "violations",
        validation.rejection_reason().alias("reason"),
        validation.payload_field_text("order_id").alias("order_id"),
    )


def route_events(
    validated: DataFrame, settings: PublishSettings, write_token: str | None
) -> None:
    """Publish the valid rows of a cached or materialized :func:`validate_events` result and quarantine the rest."""
    rejected_table = rejected_events_table(validated.sparkSession, settings.output_dir)
    rejected_table.append_if_any(validated.filter(F.isnotnull("reason")), write_token)
    _publish_events(validated.filter(F.isnull("reason")), settings, write_token)


def publish_outbox(spark: SparkSession, settings: PublishSettings) -> None:
    """Publish every valid event, keyed by its order id; quarantine the rest with a reason.

    The outbox is read and validated once. If all three destinations are directories on the same file system,
    they are written in that same pass. Otherwise they are written from a materialized copy of the validated events.
    """
    validated = _read_validated_outbox(spark, settings)
    topics = settings.topics(spark)
    output_fs_uri = FileSystem(spark, settings.output_dir).address
    topic_dirs = [
        topic.table.path for topic in topics.values() if isinstance(topic, FolderTopic)
    ]
    if len(topic_dirs) == len(topics) and all(
        FileSystem(spark, path).address == output_fs_uri for path in topic_dirs
    ):
        _write_folders(validated, topics, settings)
    else:
        route_events(
            materialize(validated, "checked-outbox"), settings, settings.run_id
        )


def publish_until_fault(spark: SparkSession, settings: PublishSettings) -> DataFrame:
    """Publish in strict mode: stop each producer permanently at its first invalid event.

    Writes and returns one row per producer with its published counts and where and why it stopped.
    """
    sort_key = F.struct("created_at", "outbox_id")
    should_publish = F.isnull("stop") | (sort_key < F.col("stop.turn"))
    report_table = producer_stops_table(spark, settings.output_dir)
    with cached(_read_validated_outbox(spark, settings)) as validated:
        first_failures = (
            validated.filter(F.isnotnull("reason"))
            .groupBy("producer_id")
            .agg(F.min(F.struct(sort_key.alias("turn"), "reason")).alias("stop"))
        )
        events = salted_lookup_join(validated, first_failures, ["producer_id"], "left")
        _publish_events(events.filter(should_publish), settings, settings.run_id)
        producer_stats = events.groupBy("producer_id").agg(
            F.count_if(should_publish & (F.col("kind") == "order")).alias(
                "orders_published"
            ),
            F.count_if(should_publish & (F.col("kind") == "payment")).alias(
                "payments_published"
            ),
            F.min("stop.turn.outbox_id").alias("stopped_at_id"),
            F.count_if(~should_publish).alias("withheld"),
            F.min("stop.reason").alias("broken_rule"),
        )
        report_table.append(producer_stats, settings.run_id)
    return report_table.read_newest()


def _read_validated_outbox(spark: SparkSession, settings: PublishSettings) -> DataFrame:
    return validate_events(
        spark.read.schema(OUTBOX_SCHEMA).parquet(settings.outbox_path), settings
    )


def _write_folders(
    validated: DataFrame, topics: dict[str, FolderTopic], settings: PublishSettings
) -> None:
    """Write to a staging directory partitioned by destination, then move each partition into its table."""
    spark = validated.sparkSession
    destination = F.when(F.isnull("reason"), F.col("kind")).otherwise(_REJECTED)
    is_rejected = F.col("destination") == _REJECTED
    # Each row populates only its destination table's columns. The rest are null, which Parquet stores cheaply.
    routed = validated.withColumn("destination", destination).select(
        "destination",
        *[
            F.when(is_rejected, F.col(name)).alias(name)
            for name in validated.drop("order_id").columns
        ],
        *[
            F.when(~is_rejected, value).alias(name)
            for name, value in _record_columns().items()
        ],
    )
    topic_name = F.coalesce(
        *[
            F.when(F.col("destination") == kind, topic.name)
            for kind, topic in topics.items()
        ]
    )
    tables = {kind: topic.table for kind, topic in topics.items()}
    tables[_REJECTED] = rejected_events_table(spark, settings.output_dir)
    write_token = settings.run_id or new_write_token()
    pending_tables = {
        name: table
        for name, table in tables.items()
        if not table.create().holds(write_token)
    }
    records = with_record_defaults(routed, topic_name).filter(
        F.col("destination").isin(list(pending_tables))
    )

    staging_dir = f"{settings.output_dir}/_attempt-{new_write_token()}"
    # Keep a writer open per destination so that tasks do not have to sort their rows first.
    with session_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)}
    ):
        records.write.partitionBy("destination").parquet(staging_dir)
    for partition_dir in FileSystem(spark, staging_dir).names(staging_dir):
        pending_tables[partition_dir.removeprefix("destination=")].adopt(
            f"{staging_dir}/{partition_dir}", write_token
        )


def _publish_events(
    events: DataFrame, settings: PublishSettings, write_token: str | None
) -> None:
    columns = [value.alias(name) for name, value in _record_columns().items()]
    for kind, topic in settings.topics(events.sparkSession).items():
        topic.publish(
            events.filter(F.col("kind") == kind).select(*columns), write_token
        )


def _record_columns() -> dict[str, Column]:
    """Map outbox columns to record columns. Payloads are unchanged; folder topics use the outbox id as the offset."""
    return {
        "record_key": F.col("order_id").cast("binary"),
        "record_value": F.col("payload").cast("binary"),
        "record_offset": F.col("outbox_id"),
        "record_time": F.col("created_at"),
    }
