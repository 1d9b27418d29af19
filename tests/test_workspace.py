from types import SimpleNamespace

import pytest

from orderflow.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    materialize,
    scratch_folder,
    session_conf,
)


def test_materialize_truncates_lineage_using_shared_folder(spark):
    df = materialize(spark.range(10), "numbers")
    assert df.count() == 10
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in df.inputFiles()
    )
    assert scratch_folder(spark, "numbers") != scratch_folder(spark, "numbers")


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")


def test_restores_conf_and_unpersists_cache_on_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.orderflow.unheardOf": "1"}
    with pytest.raises(KeyError), session_conf(spark, overrides), cached(
        spark.range(3)
    ) as df:
        assert df.is_cached
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
    assert not df.is_cached
