"""A file-backed fake of Spark's Kafka connector, with the same options and schema.

The bootstrap servers option is a directory path. Each topic has a single partition, and offsets
are assigned sequentially to the messages in its files, sorted by file name.
"""

import pickle
import time
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class FakeKafkaConnector(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return _Reader(self._folder("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._folder("subscribe"))

    def writer(self, schema, overwrite):
        return _Writer(self._folder("topic"))

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self._folder("topic"))

    def _folder(self, topic_option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[topic_option])


class _Topic:
    def __init__(self, folder):
        self.folder = folder

    def messages(self):
        records = [
            message
            for file in sorted(self.folder.glob("*"))
            for message in pickle.loads(file.read_bytes())
        ]
        return [
            (key, value, self.folder.name, 0, offset, received_at, 0, headers)
            for offset, (key, value, headers, received_at) in enumerate(records)
        ]

    def write(self, rows):
        received_at = datetime.now(timezone.utc)
        messages = [
            (row.key, row.value, [tuple(header) for header in row.headers], received_at)
            for row in rows
        ]
        self.folder.mkdir(exist_ok=True)
        (self.folder / str(time.time_ns())).write_bytes(pickle.dumps(messages))
        return WriterCommitMessage()


class _Reader(_Topic, DataSourceReader):
    def read(self, partition):
        return iter(self.messages())


class _StreamReader(_Topic, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        messages = self.messages()
        return iter(messages[start["offset"] :]), {"offset": len(messages)}

    def readBetweenOffsets(self, start, end):
        return iter(self.messages()[start["offset"] : end["offset"]])


class _Writer(_Topic, DataSourceWriter):
    pass


class _StreamWriter(_Topic, DataSourceStreamWriter):
    pass
