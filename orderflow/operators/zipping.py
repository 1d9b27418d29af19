"""Add columns to a stored table by row position, for rows that are too wide to shuffle for a join."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from orderflow.workspace import session_conf

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Pin file splits within this context, so every scan of a table has the same partitions and row order.

    By default, Spark splits files by the number of cores, which changes as executors are added or removed.
    """
    min_splits = spark.conf.get(_MIN_SPLITS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return session_conf(spark, {_MIN_SPLITS_SETTING: min_splits})


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions that :func:`zip_rows` reads from ``df``."""
    return df._jdf.javaRDD().getNumPartitions()


def zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine each row of ``left`` with the row at the same partition and position in ``right``.

    Both sides are read row by row, with no shuffle, sort or hash table. This call finalizes their
    query plans. Both must have the same number of partitions and the same row count per partition.
    """
    spark = left.sparkSession
    # Spark drops the partitions of a shuffle that produces no rows.
    if partition_count(right) == 0 and left.isEmpty():
        return left.crossJoin(right).limit(0)
    # Zip in the JVM, because zipping Python RDDs would pickle every row.
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd.rdd(), encoder).toDF(), spark
    ).select("_1.*", "_2.*")
