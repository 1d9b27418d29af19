"""Tests for metrics history compaction, which keeps reads cheap as writes accumulate."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderflow.files import FileSystem
from orderflow.jobs.compaction import HistoryCompactionSettings, run_history_fold
from orderflow.reports import serving
from orderflow.sinks.history import MetricsHistory
from orderflow.sources.tables import read_table
from tests.samples import bag_of, physical_plan, collect_rows

NUM_WRITES = 5


@pytest.fixture
def revisions(spark, awkward_dir):
    return read_table(spark, awkward_dir, "order_metrics")


@pytest.fixture
def history(spark, revisions, tmp_path):
    history = MetricsHistory(spark, str(tmp_path))
    for n in range(NUM_WRITES):
        history.load(revisions.filter(F.col("id") % NUM_WRITES == n), n + 1)
    return history


def test_compaction_preserves_revisions_and_query_results_and_enables_partition_pruning(
    spark, revisions, history, tmp_path
):
    def run_serving_queries(df):
        day_df = serving.revisions_between(df, "2025-02-26", "2025-02-27").select(
            "id", "is_current"
        )
        return list(
            map(
                bag_of,
                (
                    serving.latest_metrics(df),
                    day_df,
                    serving.user_revision_history(df, "ann"),
                ),
            )
        )

    for write_id in (2, 4, 4, 1):
        run_history_fold(
            spark,
            HistoryCompactionSettings(output_dir=str(tmp_path), fold_through=write_id),
        )
    history.load(revisions, 2)
    expected_df = revisions.withColumn("is_folded", F.col("id") % NUM_WRITES < 4)
    assert bag_of(history.read(), *expected_df.columns) == bag_of(expected_df)
    assert run_serving_queries(history.read()) == run_serving_queries(revisions)

    day_df = serving.revisions_between(history.read(), "2025-02-26", "2025-02-27")
    assert re.search(
        r"PartitionFilters: .*window_date#\d+ >= 2025-02-26.*<= 2025-02-26",
        physical_plan(day_df),
    )
    assert set(re.findall(r"/id=(\d+)/", " ".join(history.read().inputFiles()))) == {
        "5"
    }


@pytest.mark.parametrize(
    "moves", [0, 1, 2], ids=["before it is written", "before any date", "between dates"]
)
def test_interrupted_compaction_exposes_no_duplicates_and_can_be_retried(
    revisions, history, monkeypatch, moves
):
    allowed_moves = iter(range(moves))

    def move_or_fail(fs, source, target, original_move=FileSystem.move):
        if next(allowed_moves, None) is None:
            raise OSError("lost the disk")
        original_move(fs, source, target)

    history.revisions.fold(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the disk"):
        patch.setattr(FileSystem, "move", move_or_fail)
        history.revisions.fold(3)
    assert bag_of(history.read(), *revisions.columns) == bag_of(revisions)
    assert history.revisions.fold() == NUM_WRITES
    assert bag_of(history.read().filter("is_folded"), *revisions.columns) == bag_of(
        revisions
    )


def test_read_skips_compacted_write_directories_after_thousands_of_writes(
    spark, revisions, history, tmp_path
):
    table = history.revisions
    for write_id in range(NUM_WRITES + 1, 2_000):
        Path(table.folder(write_id)).mkdir()
    shutil.copytree(table.folder(1), table.folder(2_000))
    assert table.fold(1_999) == 1_999
    Path(table.folder(2), "unreadable.parquet").write_text(
        "a read that opened this would fail"
    )

    reopened_history = MetricsHistory(spark, str(tmp_path))
    assert reopened_history.last_id() == 2_000
    counts = dict(collect_rows(reopened_history.read().groupBy("is_folded").count()))
    assert counts == {
        True: revisions.count(),
        False: revisions.filter(F.col("id") % NUM_WRITES == 0).count(),
    }


def test_rejects_non_contiguous_write_id(spark, revisions, tmp_path):
    with pytest.raises(ValueError, match="would leave a gap"):
        MetricsHistory(spark, str(tmp_path)).load(revisions, 2)
