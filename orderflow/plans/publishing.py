"""Plans that validate and publish events, optionally running the streams that consume them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.jobs import publish, system
from orderflow.operators import codec
from orderflow.plans.bounded import BoundedRun
from orderflow.reports import outbox
from orderflow.sources.tables import read_table, read_topics
from orderflow.sources.topics import FolderTopic
from orderflow.streaming.enrichment import ENRICHED_TOPIC
from orderflow.streaming.metrics import read_history
from orderflow.streaming.outbox import OutboxRelaySettings, start_outbox_relay
from orderflow.workspace import scratch_folder

BROKERS_SETTING = "spark.orderflow.bootstrapServers"


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations for each order in the outbox.

    There is one row per field and rule, so producers see everything they need to fix. A payload
    that is not a JSON object yields a single row with an empty field name.
    """
    return outbox.violations(
        read_table(spark, data_dir, "event_outbox"), "order", contracts.ORDER
    )


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations for each payment in the outbox.

    Applies the same rules as ``validate_orders``, plus a check against the allowed statuses.
    """
    return outbox.violations(
        read_table(spark, data_dir, "event_outbox"), "payment", contracts.PAYMENT
    )


def producer_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid events by producer and reason.

    Use this to decide which producers to fix first. ``event_share`` is relative to all events from
    that producer.
    """
    validated = publish.validate_events(
        read_table(spark, data_dir, "event_outbox"), contracts.ContractSettings()
    )
    return outbox.producer_faults(validated)


def validated_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid outbox events and return the records read back from both topics.

    Payloads are published unchanged, keyed by order id. Invalid events are quarantined with their
    validation errors and never reach consumers.
    """
    settings = (
        BoundedRun(spark, data_dir, "publish")
        .use_new_topics()
        .settings(publish.PublishSettings)
    )
    publish.publish_outbox(spark, settings)
    return _read_published_records(spark, settings).select(
        F.col("record_offset").alias("outbox_id"),
        "topic",
        F.col("record_key").cast("string"),
        F.col("record_value").cast("string"),
        "record_time",
    )


def stream_outbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as a stream and return each event's destination and any rejection reason.

    The relay suits a continuously growing outbox because its checkpoint tracks which files have
    been processed.
    """
    run = BoundedRun(spark, data_dir, "outbox_relay").use_new_topics()
    settings = run.catch_up(start_outbox_relay, OutboxRelaySettings)
    published = _read_published_records(spark, settings).select(
        F.col("record_offset").alias("outbox_id"), F.col("topic").alias("destination")
    )
    rejected = publish.rejected_events_table(spark, run.folder).read()
    return published.unionByName(
        rejected.select(
            "outbox_id", F.lit("quarantine").alias("destination"), "reason"
        ),
        allowMissingColumns=True,
    )


def publish_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each producer's events until its first invalid one, and return progress per producer.

    Intended for producers whose event sequence must have no gaps. ``withheld`` counts the invalid
    event and all subsequent events.
    """
    settings = (
        BoundedRun(spark, data_dir, "strict_publish")
        .use_new_topics()
        .settings(publish.PublishSettings)
    )
    return publish.publish_until_fault(spark, settings).drop("broken_rule")


def encode_keyed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived orders as keyed JSON and return the records read back from the topic.

    Original timestamps are preserved, so any stream can process the archive as if it were live.
    ``field_names`` lists each record's JSON keys; null fields are omitted.
    """
    topic = FolderTopic(spark, f"{scratch_folder(spark, 'republish')}/orders")
    topic.publish(codec.encode_orders(read_table(spark, data_dir, "order_archive")))
    records = topic.read().select(
        F.col("record_key").cast("string"),
        F.col("record_value").cast("string"),
        "record_time",
    )
    return records.withColumn(
        "field_names", F.array_join(F.json_object_keys("record_value"), ",")
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, run both streams and return the leaderboard with each user's enriched records.

    All stages share the same settings, and the result is read from their persisted output. The run
    fails if either stream fails.
    """
    run = BoundedRun(spark, data_dir, "end_to_end").use_new_topics()
    return system.run_system(spark, run.settings(system.SystemSettings))


def live_broker_jobs(
    spark: SparkSession, data_dir: str, topic_prefix: str = "trial-"
) -> DataFrame:
    """Publish the retained records and the outbox, run both streams and return row counts per stage.

    If ``spark.orderflow.bootstrapServers`` is set, the topics are on those Kafka brokers, and
    ``topic_prefix`` isolates them from production topics. Otherwise, they are backed by folders.
    ``transport`` indicates which was used.
    """
    run = BoundedRun(spark, data_dir, "live_jobs").use_new_topics()
    servers = spark.conf.get(BROKERS_SETTING, None)
    topics = {
        "orders_topic": "orders",
        "payments_topic": "payments",
        "output_topic": ENRICHED_TOPIC,
    }
    topic_overrides = (
        {setting: topic_prefix + name for setting, name in topics.items()}
        if servers
        else {}
    )
    settings = run.settings(
        system.SystemSettings, bootstrap_servers=servers, **topic_overrides
    )
    inputs = {
        "orders": settings.topic(spark, settings.orders_topic),
        "payments": settings.topic(spark, settings.payments_topic),
    }
    for name, records in read_topics(spark, data_dir).items():
        inputs[name].publish(records)
    publish.publish_outbox(spark, settings)
    system.run_streams(spark, settings)

    stages = {
        "order_records": inputs["orders"].read(),
        "payment_records": inputs["payments"].read(),
        "rejected_events": publish.rejected_events_table(spark, run.folder).read(),
        "metric_revisions": read_history(spark, settings),
        "enriched_records": settings.topic(spark, settings.output_topic).read(),
    }
    transport = F.lit("kafka" if servers else "folder").alias("transport")
    counts = [
        df.agg(F.lit(stage).alias("stage"), transport, F.count("*").alias("row_count"))
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _read_published_records(
    spark: SparkSession, settings: publish.PublishSettings
) -> DataFrame:
    orders, payments = (
        settings.topic(spark, name)
        for name in (settings.orders_topic, settings.payments_topic)
    )
    return orders.read().unionByName(payments.read())
