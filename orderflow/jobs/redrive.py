"""Redrive dead letters that failed validation only because of formatting errors."""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contracts import Contract, ContractSettings, Field
from orderflow.functions import json_text
from orderflow.operators import validation
from orderflow.sinks.batch_table import BatchTable
from orderflow.sources.topics import RECORD_SCHEMA, TopicSettings
from orderflow.streaming.hygiene import dead_letter_table
from orderflow.streaming.runtime import TableOutputSettings
from orderflow.workspace import session_conf

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_OUTCOME_SCHEMA = f"{RECORD_SCHEMA}, reason string, repaired string, order_id string"


@dataclass(frozen=True, kw_only=True)
class RedriveSettings(TopicSettings, ContractSettings, TableOutputSettings):
    """Settings for redriving the dead letters under ``output_dir``.

    orders_topic: the destination topic for repaired orders.
    payments_topic: the destination topic for repaired payments.
    """

    orders_topic: str = "orders"
    payments_topic: str = "payments"


def parked_letters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the unrepairable dead letters with their original payload and remaining rejection reason."""
    # Bypass partition discovery, since older writes are not partitioned by destination.
    path = _outcome_table(spark, output_dir).path
    outcomes = spark.read.schema(_OUTCOME_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )
    return outcomes.filter(F.isnotnull("reason")).drop("repaired", "order_id")


def redrive_dead_letters(spark: SparkSession, settings: RedriveSettings) -> None:
    """Repair the dead letters added since the last run, publish the valid records and park the rest.

    Repair normalizes keys to the contract's casing, drops undeclared keys and unquotes numeric fields.
    Missing values are never imputed. Outcomes are persisted before publishing and a receipt is written
    afterwards, so the next run completes an interrupted publish first.
    """
    dead_letters = dead_letter_table(spark, settings.output_dir)
    outcomes = _outcome_table(spark, settings.output_dir).create()
    receipts = BatchTable(
        spark, f"{settings.output_dir}/redrive_receipts", "topic string, records bigint"
    )
    topics = {"orders": settings.orders_topic, "payments": settings.payments_topic}
    topics = {
        name: settings.topic(spark, topic).create() for name, topic in topics.items()
    }

    def publish_pending() -> None:
        if (write_number := outcomes.last_write()) > receipts.last_write():
            payload = {
                "record_key": F.col("order_id").cast("binary"),
                "record_value": F.col("repaired").cast("binary"),
            }
            records = (
                outcomes.read([write_number])
                .filter(F.isnull("reason"))
                .withColumns(payload)
                .drop("arrived_at")
            )
            for name, topic in topics.items():
                topic.publish(
                    records.filter(F.col("topic") == name), f"redrive-{write_number}"
                )
            receipts.append(
                records.groupBy("topic").agg(F.count("*").alias("records")),
                number=write_number,
            )

    publish_pending()
    last_processed = outcomes.last_write()
    if new_writes := [
        write_number
        for write_number in dead_letters.writes()
        if write_number > last_processed
    ]:
        contracts = {
            "orders": settings.order_contract(),
            "payments": settings.payment_contract(),
        }
        destination = F.when(F.isnull("reason"), F.col("topic")).otherwise("parked")
        repair_results = _try_repairs(
            dead_letters.read(new_writes), contracts
        ).withColumn("destination", destination)
        # One concurrent writer per destination avoids a sort before the partitioned write.
        with session_conf(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(topics) + 2)}
        ):
            outcomes.append(repair_results, number=new_writes[-1])
        publish_pending()


def _try_repairs(dead_letters: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Add the ``repaired`` payload to each dead letter, with a rejection ``reason`` if it is still invalid."""
    members = json_text.object_entries(
        json_text.parse_strictly(json_text.utf8_text(F.col("record_value")))
    )
    payloads = [
        F.when(F.col("topic") == topic, _build_repaired_payload(contract))
        for topic, contract in contracts.items()
    ]
    is_object = F.isnotnull("entries")
    repaired = dead_letters.withColumn("entries", F.map_entries(members)).withColumn(
        "repaired", F.when(is_object, F.coalesce(*payloads))
    )
    return validation.validate_by_kind(
        repaired, F.col("repaired"), F.col("topic"), contracts
    ).withColumns(
        {
            "reason": F.when(is_object, validation.rejection_reason()).otherwise(
                F.col("reason")
            ),
            "order_id": validation.payload_field_text("order_id"),
        }
    )


def _build_repaired_payload(contract: Contract) -> Column:
    members = [
        F.concat(F.lit(f"{json.dumps(field.name)}:"), _field_value_json(field))
        for field in contract.fields
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _field_value_json(field: Field) -> Column:
    """Return a contract field's value as JSON, or null unless exactly one key matches case-insensitively."""

    def to_ascii_lower(key: Column) -> Column:
        return F.translate(key, string.ascii_uppercase, string.ascii_lowercase)

    matches = F.filter(
        "entries",
        lambda entry: to_ascii_lower(entry["key"]) == to_ascii_lower(F.lit(field.name)),
    )

    def serialize_value(value: Column) -> Column:
        as_json = F.to_json(value)
        text = F.try_variant_get(value, "$", "string")
        # Parsing turns 2.0 into decimal 2. Restore the decimal point, since consumers treat the two differently.
        had_decimal_point = (
            F.schema_of_variant(value).like("DECIMAL(%,0)")
            & as_json.try_cast("bigint").isNotNull()
        )
        is_quoted_number = json_text.has_json_type(value, "string") & text.rlike(
            _JSON_NUMBER
        )
        return (
            F.when(
                is_quoted_number & F.lit(field.json_type in ("integer", "number")), text
            )
            .when(had_decimal_point, F.concat(as_json, F.lit(".0")))
            .otherwise(as_json)
        )

    return F.when(
        F.size(matches) == 1, F.transform(matches["value"], serialize_value)[0]
    )


def _outcome_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the redrive outcomes table. Each write reuses the number of the last dead-letter write it covers.

    Parked records and each topic's repaired records are stored in separate files, so filters on
    ``reason`` or ``topic`` can skip files using their statistics.
    """
    schema = f"{_OUTCOME_SCHEMA}, destination string"
    return BatchTable(
        spark, f"{output_dir}/redrive_outcomes", schema, partition_by=["destination"]
    )
