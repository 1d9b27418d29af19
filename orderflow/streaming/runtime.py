"""Configure, start and monitor streaming queries."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.files import FileSystem
from orderflow.functions.times import micros
from orderflow.operators import codec
from orderflow.operators.windows import DEFAULT_TRIGGER
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.fan_out import MAX_TASKS_SETTING, fan_out
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.sources.topics import TopicSettings
from orderflow.streaming.health import HealthLog
from orderflow.workspace import (
    SHARED_FOLDER_SETTING,
    is_local,
    session_conf,
    shuffle_partitions,
)

AVAILABLE_NOW = "available-now"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# These settings determine the state keys. If one changed, Spark would silently produce wrong results.
_IMMUTABLE_SETTINGS = {
    "window_duration": micros,
    "window_slide": micros,
    "session_gap": micros,
    "join_bound": micros,
    "join_pieces": int,
}
_IMMUTABLE_SETTINGS_FILE = "fixed_settings.json"
# A task can write this many records to the state store in seconds, and they fit in its write buffers.
_RECORDS_PER_PARTITION = 100_000
# Above this backlog, the state is too large to keep in executor memory between tasks.
_LARGE_BACKLOG = 1_000_000
# Enough tasks to balance the load when task durations vary.
_TASKS_PER_CORE = 3
_POLL_SECONDS = 1
_start_lock = threading.Lock()


@dataclass(frozen=True, kw_only=True)
class StreamSettings(TopicSettings):
    """Settings common to all streams.

    stream_name: the query name; must be unique among the session's active streams.
    checkpoint_dir: shared directory to resume from; defaults to <spark.checkpoint.dir>/<stream_name>.
    trigger_interval: time between batches, or "available-now" to catch up and then stop.
    state_partitions: fixed on the first run; defaults to the session's shuffle partitions, scaled up for a backlog.
    state_on_heap: keep state in memory instead of RocksDB; faster, but the state must fit. Fixed on the first run.
    idle_batches: whether to run no-data micro-batches to close windows and evict state.
    health_dir: directory for per-batch metrics on input, late records, state size and duration.
    """

    stream_name: str
    checkpoint_dir: str | None = None
    trigger_interval: str = DEFAULT_TRIGGER
    state_partitions: int | None = None
    state_on_heap: bool = False
    idle_batches: bool = True
    health_dir: str | None = None

    def checkpoint(self, spark: SparkSession) -> str:
        if self.checkpoint_dir:
            return self.checkpoint_dir
        if shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
            return f"{shared_dir.rstrip('/')}/{self.stream_name}"
        raise ValueError(
            f"stream {self.stream_name} needs checkpoint_dir or {SHARED_FOLDER_SETTING}"
        )

    def backlog(self, spark: SparkSession) -> int:
        """Return an upper bound on the pending records one batch adds to state, or 0 if not sized by backlog."""
        return 0

    def partitions(self, spark: SparkSession, backlog: int = 0) -> int:
        """Return the number of state partitions, scaled with the backlog to limit partition size."""
        if self.state_partitions:
            return self.state_partitions
        default_partitions = shuffle_partitions(spark)
        if is_local(spark):
            # Each state partition commits files every batch, and local mode does not benefit from
            # having more partitions than cores.
            default_partitions = min(
                default_partitions, spark.sparkContext.defaultParallelism
            )
        return max(default_partitions, math.ceil(backlog / _RECORDS_PER_PARTITION))

    def health_log(self, spark: SparkSession) -> HealthLog | None:
        return HealthLog(spark, self.health_dir) if self.health_dir else None


@dataclass(frozen=True, kw_only=True)
class OrderSourceSettings(StreamSettings):
    """Settings for a stream that consumes orders.

    orders_topic: the topic of raw order records.
    """

    orders_topic: str = "orders"

    def orders(self, spark: SparkSession, *keep: str) -> DataFrame:
        return codec.decode_orders(
            self.topic(spark, self.orders_topic).read_stream(), keep
        )


@dataclass(frozen=True, kw_only=True)
class PaymentSourceSettings(StreamSettings):
    """Settings for a stream that consumes payments.

    payments_topic: the topic of raw payment records.
    """

    payments_topic: str = "payments"

    def payments(self, spark: SparkSession, *keep: str) -> DataFrame:
        return codec.decode_payments(
            self.topic(spark, self.payments_topic).read_stream(), keep
        )


@dataclass(frozen=True, kw_only=True)
class TableOutputSettings:
    """Settings for a job that writes tables.

    output_dir: the base directory for the job's output tables.
    """

    output_dir: str


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    output_mode: str,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a named query that resumes from its checkpoint. ``conf`` applies only to this query."""
    _validate_immutable_settings(spark, settings)
    if settings.trigger_interval == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    writer = writer.queryName(settings.stream_name).outputMode(output_mode)
    writer = writer.option("checkpointLocation", settings.checkpoint(spark))
    # A query copies the session config on start, so the original values can be restored afterwards.
    with _start_lock, session_conf(
        spark, {**_stream_conf(spark, settings), **(conf or {})}
    ):
        return writer.start()


def start_upserts(
    updates: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting each batch's updated rows."""
    table.create()
    writer = fan_out(updates, lambda batch: table.upsert(batch.rows, batch.token))
    return start_stream(updates.sparkSession, writer, settings, "update", conf)


def start_appends(
    rows: DataFrame, table: BatchTable, settings: StreamSettings
) -> StreamingQuery:
    """Append each row of a stream to ``table`` exactly once."""
    table.create()
    writer = fan_out(rows, lambda batch: table.append(batch.rows, batch.token))
    return start_stream(rows.sparkSession, writer, settings, "append")


def await_streams(*queries: StreamingQuery, health: HealthLog | None = None) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_queries.append(query)
            if health:
                health.record(query)
    finally:
        for query in queries:
            query.stop()


def fixed_settings(spark: SparkSession, checkpoint: str) -> dict[str, str | int]:
    """Read the immutable settings saved in the checkpoint on the stream's first run."""
    return json.loads(
        FileSystem(spark, checkpoint).read_text(
            f"{checkpoint}/{_IMMUTABLE_SETTINGS_FILE}"
        )
    )


def _validate_immutable_settings(spark: SparkSession, settings: StreamSettings) -> None:
    """Save the immutable settings in the checkpoint on the first run, and raise if a later run changes them."""
    current_values = {
        name: getattr(settings, name)
        for name in _IMMUTABLE_SETTINGS
        if hasattr(settings, name)
    }
    parsed_values = {
        name: _IMMUTABLE_SETTINGS[name](value) for name, value in current_values.items()
    }
    path = f"{settings.checkpoint(spark)}/{_IMMUTABLE_SETTINGS_FILE}"
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        fs.write_text(path, json.dumps(current_values))
    for name, original in fixed_settings(spark, settings.checkpoint(spark)).items():
        if name in parsed_values and parsed_values[name] != _IMMUTABLE_SETTINGS[name](
            original
        ):
            raise ValueError(
                f"{name} was {original!r} when this checkpoint was made; to change it, start a new one"
            )


def _stream_conf(spark: SparkSession, settings: StreamSettings) -> dict[str, str]:
    """Build the stream's Spark config overrides, plus defaults for keys not set on the session."""
    backlog = settings.backlog(spark)
    defaults = _state_defaults(spark, settings, backlog)
    if backlog > _LARGE_BACKLOG:
        # Every task reports a metric for every state partition. With one task per partition,
        # the number of metrics would grow quadratically with the backlog.
        defaults[MAX_TASKS_SETTING] = str(_TASKS_PER_CORE * _expected_cores(spark))
    if FileSystem(spark, settings.checkpoint(spark)).scheme == "file":
        # On a locally mounted filesystem, the default checkpoint manager spawns several shell commands per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FILESYSTEM_CHECKPOINT_MANAGER
        )
    return {
        **{
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
        "spark.sql.shuffle.partitions": str(settings.partitions(spark, backlog)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            settings.idle_batches
        ).lower(),
    }


def _expected_cores(spark: SparkSession) -> int:
    """Estimate the core count, assuming at least one per shuffle partition if the cluster may still scale up."""
    cores = spark.sparkContext.defaultParallelism
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(cores, shuffle_partitions(spark)) if uses_dynamic_allocation else cores


def _state_defaults(
    spark: SparkSession, settings: StreamSettings, backlog: int
) -> dict[str, str]:
    """Return RocksDB defaults that keep state on executor disks, unless the job or session selects another store."""
    if settings.state_on_heap or spark.conf.get(_STATE_PROVIDER, _ROCKSDB) != _ROCKSDB:
        return {}
    is_large = backlog > _LARGE_BACKLOG
    return {
        _STATE_PROVIDER: _ROCKSDB,
        # Changelog checkpointing commits small batches quickly, but a restart has to replay every change.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
            not is_large
        ).lower(),
        "spark.sql.streaming.stateStore.unloadOnCommit": str(is_large).lower(),
        # Otherwise every state store preallocates megabytes of disk space, regardless of its size.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Tracking the row count adds a read before every write, which takes a third of a large join's runtime.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(
            bool(settings.health_dir)
        ).lower(),
    }
