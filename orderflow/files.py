"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    @property
    def scheme(self) -> str:
        """The URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self._fs.getUri().getScheme()

    @property
    def address(self) -> str:
        """The file system URI. Files can be renamed between locations that share it."""
        return self._fs.getUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def partition_numbers(self, path: str, column: str) -> list[int]:
        """Return the integer values of the ``column=N`` partitions directly under ``path``, in ascending order."""
        if not self.exists(path):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per directory.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(path))
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            map(int, re.findall(rf"/{re.escape(column)}=(-?\d+)(?:,|}}$)", listing))
        )

    def names(self, path: str) -> list[str]:
        """List the entries directly under a small directory, excluding those Spark treats as hidden."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def touch(self, path: str) -> None:
        """Create an empty file; fails if it exists."""
        self._fs.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically; fails if it exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a path. Fails if ``target`` exists, since Hadoop would overwrite a file or move into a directory."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
