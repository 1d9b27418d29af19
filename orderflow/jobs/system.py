"""Run the end-to-end pipeline from one configuration: publish, aggregate, enrich and serve."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs.publish import PublishSettings, publish_outbox
from orderflow.operators.enrichment import decode_enriched
from orderflow.reports import serving
from orderflow.streaming.enrichment import EnrichmentSettings, start_enrichment
from orderflow.streaming.metrics import MetricsSettings, read_history, start_metrics
from orderflow.streaming.runtime import AVAILABLE_NOW, await_streams


@dataclass(frozen=True, kw_only=True)
class StreamPairSettings(MetricsSettings, EnrichmentSettings):
    """Settings for both streams. Each gets its own name and its own subdirectory of ``checkpoint_dir``.

    backlog_records: the backlog record count used to size both streams; computed by default.
    """

    stream_name: str = "orders"
    backlog_records: int | None = None

    def backlog(self, spark: SparkSession) -> int:
        return (
            super().backlog(spark)
            if self.backlog_records is None
            else self.backlog_records
        )

    def for_stream(self, stream: str) -> StreamPairSettings:
        checkpoint_dir = self.checkpoint_dir and f"{self.checkpoint_dir}/{stream}"
        return replace(
            self,
            stream_name=f"{self.stream_name}_{stream}",
            checkpoint_dir=checkpoint_dir,
        )


@dataclass(frozen=True, kw_only=True)
class SystemSettings(StreamPairSettings, PublishSettings):
    """Settings for the publisher and both streams, which by default stop once they have caught up."""

    trigger_interval: str = AVAILABLE_NOW


def run_streams(spark: SparkSession, settings: StreamPairSettings) -> None:
    """Run the metrics and enrichment streams concurrently; fail if either fails."""
    settings = replace(settings, backlog_records=settings.backlog(spark))
    metrics_query = start_metrics(spark, settings.for_stream("metrics"))
    try:
        enrichment_query = start_enrichment(spark, settings.for_stream("enrichment"))
        await_streams(
            metrics_query, enrichment_query, health=settings.health_log(spark)
        )
    finally:
        metrics_query.stop()


def run_system(spark: SparkSession, settings: SystemSettings) -> DataFrame:
    """Publish the outbox, let both streams catch up, and return the leaderboard built from their output."""
    publish_outbox(spark, settings)
    run_streams(spark, settings)
    return leaderboard_with_payments(spark, settings)


def leaderboard_with_payments(
    spark: SparkSession, settings: StreamPairSettings
) -> DataFrame:
    """Return the leaderboard with each user's enriched record count."""
    enriched = decode_enriched(settings.topic(spark, settings.output_topic).read())
    enriched_counts = enriched.groupBy("user_name").agg(
        F.count("*").alias("enriched_rows")
    )
    user_metrics = serving.latest_metrics(read_history(spark, settings)).join(
        enriched_counts, "user_name", "left"
    )
    return serving.rank_by_revenue(user_metrics.fillna({"enriched_rows": 0})).select(
        "user_name", "window_start", "order_count", "revenue", "place", "enriched_rows"
    )
