"""Test which data is read when running the metrics and enrichment streams and exporting their state."""

import pytest

from orderflow.jobs import state_export, system
from orderflow.sources.topics import FolderTopic
from orderflow.workspace import session_conf
from tests.samples import at, multiset, bag_of, order, payment
from tests.work import measured


def test_stream_sizing_counts_each_topic_once_from_parquet_footers(spark, scenario):
    settings = scenario.settings(system.StreamPairSettings, console_rows=0)
    scenario.send("orders", *[(order(), 0)] * 20)
    scenario.send("payments", *[(payment("o2"), 1)] * 10)
    with measured(spark) as execution_metrics:
        system.run_streams(spark, settings)
    assert (execution_metrics.scans, execution_metrics.rows_read) == (2, 2)


def test_backlog_counts_all_records_and_ignores_empty_files(spark, scenario):
    topic = FolderTopic(spark, str(scenario.folder / "orders"))
    assert topic.backlog() == 0
    scenario.send("orders")
    assert topic.backlog() == 0
    scenario.send("orders", (None, 0), (order(), 0), (order(), 0))
    topic.publish(topic.read())
    assert topic.backlog() == 6


@pytest.mark.parametrize("state_format", ["2", "3"])
def test_join_state_export_skips_count_store_and_excludes_evicted_and_duplicate_rows(
    spark, scenario, state_format
):
    settings = scenario.settings(system.StreamPairSettings, console_rows=0)
    checkpoints = {
        f"{job}_checkpoint": settings.for_stream(job).checkpoint_dir
        for job in ("metrics", "enrichment")
    }
    scenario.send(
        "orders",
        (None, 990),
        *[(order("o1", None, price=2.5), time) for time in (600, 1_000, 650, 1_000)],
    )
    scenario.send(
        "payments",
        (payment(None), 1_001),
        *[(payment("o1"), time) for time in (870, 900, 900)],
    )
    with session_conf(
        spark, {"spark.sql.streaming.join.stateFormatVersion": state_format}
    ):
        system.run_streams(spark, settings)
    for changelog_path in list(scenario.folder.rglob("*-keyToNumValues/*.changelog")):
        # Intentionally corrupt the changelog so that loading a keyToNumValues state store would fail.
        changelog_path.write_bytes(b"unreadable")
    state_df = state_export.export_state(
        spark, scenario.settings(state_export.StateExportSettings, **checkpoints)
    )
    assert bag_of(state_df) == multiset(
        ("total", None, at(960), at(970), 2, 5.0),
        ("order", "o1", at(1_000), at(880), None, None),
        ("payment", "o1", at(900), at(880), None, None),
    )
