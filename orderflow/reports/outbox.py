"""Data quality reports for outbox events: contract violations and rejections by producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.contracts import Contract
from orderflow.operators import validation


def violations(outbox: DataFrame, kind: str, contract: Contract) -> DataFrame:
    """Validate payloads of the given kind and return one row per contract violation."""
    validated = validation.validate(
        outbox.filter(F.col("kind") == kind), F.col("payload"), contract
    )
    return validated.select("outbox_id", F.inline("violations"))


def producer_faults(validated: DataFrame) -> DataFrame:
    """Return the count, share and lowest outbox id of rejected events per producer and reason."""
    by_reason = validated.groupBy("producer_id", "reason").agg(
        F.count("*").alias("event_count"), F.min("outbox_id").alias("example_outbox_id")
    )
    producer_total = F.sum("event_count").over(Window.partitionBy("producer_id"))
    return by_reason.withColumn(
        "event_share", F.col("event_count") / producer_total
    ).filter(F.isnotnull("reason"))
