"""Settings for running a streaming job to completion over the topics stored in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.replay import Replay, arrival_slot
from orderflow.sources.tables import read_table, table_path
from orderflow.streaming.runtime import AVAILABLE_NOW, await_streams
from orderflow.workspace import scratch_folder

HALF_HOUR = "30 minutes"

Settings = TypeVar("Settings")
StreamStarter = Callable[[SparkSession, Settings], StreamingQuery]

_TOPIC_SETTINGS = {"order_topic": "orders_topic", "payment_topic": "payments_topic"}


class BoundedRun:
    """Configures a job's input tables and a new scratch directory for its output and checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._data_dir = data_dir
        self.folder = scratch_folder(spark, name)
        self._defaults = {
            "stream_name": self.folder.rpartition("/")[2],
            "output_dir": self.folder,
            "checkpoint_dir": f"{self.folder}/checkpoint",
            "trigger_interval": AVAILABLE_NOW,
            "output_topic": f"{self.folder}/orders-enriched",
            "outbox_path": table_path(data_dir, "event_outbox"),
            **{
                setting: table_path(data_dir, table)
                for table, setting in _TOPIC_SETTINGS.items()
            },
            # A run that is never resumed does not need to evict state after the last record.
            "idle_batches": False,
        }

    def settings(self, kind: type[Settings], **overrides: Any) -> Settings:
        defaults = {
            field.name: self._defaults[field.name]
            for field in fields(kind)
            if field.name in self._defaults
        }
        return kind(**{**defaults, **overrides})

    def use_new_topics(self) -> BoundedRun:
        """Point the order and payment topics at empty directories that a job can publish to."""
        self._defaults.update(
            orders_topic=f"{self.folder}/orders",
            payments_topic=f"{self.folder}/payments",
        )
        return self

    def replay(self, batch_key: Column, *tables: str) -> Replay:
        """Create a replay and redirect the given topics to it, so they contain only delivered records."""
        topic_dfs = {
            table: read_table(self._spark, self._data_dir, table) for table in tables
        }
        replay = Replay(self._spark, f"{self.folder}/replay", topic_dfs, batch_key)
        self._defaults.update(
            {_TOPIC_SETTINGS[table]: replay.topic(table) for table in tables}
        )
        return replay

    def catch_up(
        self, start: StreamStarter, kind: type[Settings], **overrides: Any
    ) -> Settings:
        """Process all available records in one micro-batch, so that none is dropped as late."""
        settings = self.settings(kind, **overrides)
        await_streams(start(self._spark, settings))
        return settings

    def by_half_hours(
        self, start: StreamStarter, kind: type[Settings], **overrides: Any
    ) -> Settings:
        """Run a stream over the order topic with one micro-batch per half hour of arrival time."""
        replay = self.replay(arrival_slot(HALF_HOUR), "order_topic")
        settings = self.settings(kind, trigger_interval="0 seconds", **overrides)
        replay.feed(start(self._spark, settings))
        return settings
