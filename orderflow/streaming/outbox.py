"""Continuously publish events as producers add files to an outbox directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.jobs.publish import (
    PublishSettings,
    validate_events,
    rejected_events_table,
    route_events,
)
from orderflow.sinks.fan_out import fan_out
from orderflow.sources.parquet import stream_files
from orderflow.sources.tables import OUTBOX_SCHEMA
from orderflow.streaming.runtime import StreamSettings, start_stream


@dataclass(frozen=True, kw_only=True)
class OutboxRelaySettings(StreamSettings, PublishSettings):
    """Settings for the outbox relay, which tracks progress with its checkpoint instead of ``run_id``."""

    stream_name: str = "outbox_relay"


def start_outbox_relay(
    spark: SparkSession, settings: OutboxRelaySettings
) -> StreamingQuery:
    """Validate and publish each new outbox file once, resuming from the checkpoint."""
    rejected_events_table(spark, settings.output_dir).create()
    for topic in (settings.orders_topic, settings.payments_topic):
        settings.topic(spark, topic).create()
    outbox = stream_files(
        spark, settings.outbox_path, OUTBOX_SCHEMA, settings.max_files_per_trigger
    )
    writer = fan_out(
        validate_events(outbox, settings),
        lambda batch: route_events(batch.rows, settings, batch.token),
    )
    return start_stream(spark, writer, settings, "append")
