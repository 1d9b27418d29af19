"""An append-only Parquet table with atomic, idempotent, numbered writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.files import FileSystem

WRITE_ORDER = "write_order"


def new_write_token() -> str:
    """Generate an idempotency token for a new write. Retries must reuse the original token."""
    return uuid.uuid4().hex


class BatchTable:
    """A single-writer Parquet table with one ``write_order=N`` partition per write.

    Each write is staged in a hidden directory and committed by renaming it, so readers never see
    partial data. Like a streaming checkpoint, this requires atomic renames. Each partition stores
    an idempotency token to detect retries. Data is never overwritten or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        number_column: str = WRITE_ORDER,
    ):
        self.path = path
        self._spark = spark
        self._ddl = schema
        self._number_column = number_column
        self._partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._last_written: int | None = None

    def create(self) -> BatchTable:
        """Create the table if it does not exist."""
        self._files.make_folder(self.path)
        return self

    def folder(self, number: int) -> str:
        """Return the partition path for the given write number."""
        return f"{self.path}/{self._number_column}={number}"

    def writes(self) -> list[int]:
        """Return all committed write numbers in ascending order."""
        return self._files.partition_numbers(self.path, self._number_column)

    def last_write(self) -> int:
        """Return the latest write number, or 0 if there are no writes.

        The writer caches this value, so directory listings do not slow a stream as its table grows.
        """
        if self._last_written is None or self._files.exists(
            self.folder(self._last_written + 1)
        ):
            return max(self.writes(), default=0)
        return self._last_written

    def holds(self, token: str) -> bool:
        """Return whether the latest write has this token. Only the latest write can be retried."""
        return self._has_token(self.last_write(), token)

    def append(
        self, df: DataFrame, token: str | None = None, number: int | None = None
    ) -> int:
        """Append ``df`` unless this token's write is already committed, and return the write number."""

        def write(staging_path: str) -> None:
            df.select(*self._columns).write.partitionBy(*self._partition_by).parquet(
                staging_path
            )

        return self._commit(write, token, number)

    def adopt(self, source_path: str, token: str | None = None) -> int:
        """Like :meth:`append`, but move a Parquet directory on the same file system without reading it."""
        self.create()
        return self._commit(
            lambda staging_path: self._files.move(source_path, staging_path),
            token,
            None,
        )

    def append_if_any(
        self, df: DataFrame, token: str | None = None, number: int | None = None
    ) -> None:
        """Append ``df`` if it has rows, avoiding empty partitions for sparse side outputs. ``df`` should be cached."""
        if df.isEmpty():
            self.create()
        else:
            self.append(df, token, number)

    def read(self, write_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or only the given writes, including the write number column."""
        paths = (
            [self.path]
            if write_numbers is None
            else [self.folder(number) for number in write_numbers]
        )
        reader = self._spark.read.schema(f"{self._ddl}, {self._number_column} bigint")
        return reader.option("basePath", self.path).parquet(*paths)

    def read_newest(self) -> DataFrame:
        """Read only the latest write, for tables where each write is a full snapshot."""
        latest = self.last_write()
        return self.read([latest] if latest else []).drop(self._number_column)

    def _commit(
        self, write_fn: Callable[[str], None], token: str | None, number: int | None
    ) -> int:
        token = token or new_write_token()
        number = number or resolve_write_order([self], token)
        if not self._files.exists(self.folder(number)):
            staging_path = f"{self.path}/_attempt-{new_write_token()}"
            write_fn(staging_path)
            self._files.touch(_token_file(staging_path, token))
            self._files.move(staging_path, self.folder(number))
            self._last_written = number
        if not self._has_token(number, token):
            raise RuntimeError(f"another writer made write {number} of {self.path}")
        return number

    @cached_property
    def _columns(self) -> list[Column]:
        return [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self._ddl)
        ]

    def _has_token(self, number: int, token: str) -> bool:
        return self._files.exists(_token_file(self.folder(number), token))


def resolve_write_order(tables: Sequence[BatchTable], token: str) -> int:
    """Return a shared write number so that rows can be ordered across ``tables``.

    A retry reuses the original number if the write was already committed to any of the tables.
    """
    for table in tables:
        if table.holds(token):
            return table.last_write()
    return max(table.last_write() for table in tables) + 1


def _token_file(folder: str, token: str) -> str:
    return f"{folder}/_token-{quote(token, safe='')}"
