"""Streaming source for Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.files import FileSystem


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None, **options
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, up to ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if FileSystem(spark, path).is_file(path):
        # Spark's file source only accepts a single file as a glob pattern.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(path)
