"""Test harness for running streaming jobs against scripted events."""

from contextlib import contextmanager
from dataclasses import fields, replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from orderflow.sources.topics import RECORD_SCHEMA
from orderflow.streaming.runtime import AVAILABLE_NOW, await_streams
from tests.samples import arrow_table, record


class Scenario:
    """Provide empty file-based orders and payments topics, and the settings that connect a job to them."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output_dir = str(folder / "output")
        self._offsets = count()
        for topic in ("orders", "payments"):
            (folder / topic).mkdir()

    def settings(self, kind, **overrides):
        defaults = {
            "orders_topic": str(self.folder / "orders"),
            "payments_topic": str(self.folder / "payments"),
            "output_topic": str(self.folder / "enriched"),
            "output_dir": self.output_dir,
            "checkpoint_dir": str(self.folder / "checkpoint"),
            "trigger_interval": AVAILABLE_NOW,
            "state_partitions": 2,
        }
        field_names = {field.name for field in fields(kind)}
        return kind(
            **{name: value for name, value in defaults.items() if name in field_names}
            | overrides
        )

    def send(self, topic: str, *events) -> None:
        """Append ``(payload, seconds after noon)`` events to a topic as a single Parquet file."""
        rows = [
            record(value, seconds, next(self._offsets), topic=topic)
            for value, seconds in events
        ]
        staging_path = self.folder / "draft.parquet"
        pq.write_table(arrow_table(RECORD_SCHEMA, rows), staging_path)
        staging_path.rename(self.folder / topic / f"{next(self._offsets)}.parquet")

    def catch_up(self, start_job, settings) -> None:
        """Run a job from its checkpoint until it has processed all available input."""
        await_streams(
            start_job(self.spark, settings), health=settings.health_log(self.spark)
        )

    @contextmanager
    def running(self, start_job, kind, **overrides):
        query = start_job(
            self.spark, self.settings(kind, trigger_interval="0 seconds", **overrides)
        )
        try:
            yield query
        finally:
            query.stop()

    def crash_after_catching_up(self, start_job, settings) -> None:
        """Run a job, then delete its last checkpoint commit to simulate a crash just after the final sink writes."""
        self.catch_up(start_job, replace(settings, idle_batches=False))
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
