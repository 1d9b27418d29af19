"""Plans for the maintenance jobs that repartition topics, redrive dead letters and export state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs import redrive, repartition, state_export, system
from orderflow.operators.codec import POSITION_COLUMNS
from orderflow.plans.bounded import BoundedRun
from orderflow.sources.topics import combine
from orderflow.streaming import hygiene


def topic_repartition_job(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Copy both topics to more partitions and return each record's old and new partition and offset.

    Each order is then co-partitioned with its payments, even if producers keyed them differently.
    """
    run = BoundedRun(spark, data_dir, "repartition")
    settings = run.settings(
        repartition.RepartitionSettings,
        new_orders_topic=f"{run.folder}/orders",
        new_payments_topic=f"{run.folder}/payments",
        new_partitions=partitions,
    )
    repartition.repartition_topics(spark, settings)
    repartitioned = combine(
        {name: topic.read() for name, topic in settings.new_topics(spark).items()}
    ).select(
        "topic",
        F.col("partition_id").alias("new_partition"),
        F.col("record_offset").alias("new_offset"),
        F.length("record_value").cast("bigint").alias("value_bytes"),
    )
    positions = repartition.position_map(spark, run.folder)
    return positions.join(
        repartitioned, ["topic", "new_partition", "new_offset"]
    ).select(*positions.columns, "value_bytes")


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and redrive the dead letters of both topics, and return the outcome for each.

    This recovers orders and payments rejected only for field name casing, an extra field or a
    quoted number. ``money_value`` is the published price or amount.
    """
    run = BoundedRun(spark, data_dir, "redrive")
    run.catch_up(hygiene.start_dead_letters, hygiene.DeadLetterSettings)
    settings = run.use_new_topics().settings(redrive.RedriveSettings)
    redrive.redrive_dead_letters(spark, settings)

    def read_republished(topic: str, money_field: str) -> DataFrame:
        key, value = (
            F.col(name).cast("string") for name in ("record_key", "record_value")
        )
        money_value = (
            F.get_json_object(value, f"$.{money_field}")
            .cast("double")
            .alias("money_value")
        )
        records = settings.topic(spark, topic).read()
        return records.select(
            *POSITION_COLUMNS,
            "record_time",
            F.lit("republished").alias("outcome"),
            key,
            value,
            money_value,
        )

    orders = read_republished(settings.orders_topic, "price")
    payments = read_republished(settings.payments_topic, "amount")
    republished = combine({"orders": orders, "payments": payments})
    parked = redrive.parked_letters(spark, run.folder).select(
        "topic", *POSITION_COLUMNS, "record_time"
    )
    return parked.withColumn("outcome", F.lit("parked")).unionByName(
        republished, allowMissingColumns=True
    )


def checkpoint_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics and enrichment jobs to the end of their topics and return their checkpointed state.

    This shows the state that would be lost with the checkpoints: totals for open windows and
    records buffered for the join.
    """
    run = BoundedRun(spark, data_dir, "state_export")
    stream_settings = run.settings(system.StreamPairSettings, console_rows=0)
    system.run_streams(spark, stream_settings)
    checkpoints = {
        f"{job}_checkpoint": stream_settings.for_stream(job).checkpoint(spark)
        for job in ("metrics", "enrichment")
    }
    return state_export.export_state(
        spark, run.settings(state_export.StateExportSettings, **checkpoints)
    )
