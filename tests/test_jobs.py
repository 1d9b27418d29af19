"""Tests for the publishing, backfill, compaction, serving and end-to-end system jobs."""

import json
from importlib import resources

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.jobs import backfill, compaction, publish, serve, system
from orderflow.operators.enrichment import decode_enriched
from orderflow.reports import serving
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.history import MetricsHistory
from orderflow.sinks.keyed_table import KeyedTable
from orderflow.sources.tables import (
    ORDER_SCHEMA,
    OUTBOX_SCHEMA,
    SCHEMAS,
    read_table,
    table_path,
)
from orderflow.sources.topics import RECORD_SCHEMA
from orderflow.streaming.enrichment import EnrichmentSettings, start_enrichment
from orderflow.streaming.metrics import HistorySettings
from orderflow.streaming.outbox import OutboxRelaySettings, start_outbox_relay
from tests.samples import (
    at,
    multiset,
    bag_of,
    create_dataframe,
    order,
    payment,
    record,
    collect_rows,
)

OUTBOX = [
    (1, 7, "order", f" {order('o1')} ", at(0)),
    (2, 7, "payment", payment("o1"), at(1)),
    (3, 7, "order", order("o2", quantity=0), at(1)),
    (4, 7, "order", order("o3"), at(1)),
    (5, 8, "order", order("o4", "bob", quantity=3), at(2)),
]


@pytest.fixture
def outbox_path(spark, tmp_path):
    path = str(tmp_path / "outbox")
    create_dataframe(spark, OUTBOX_SCHEMA, OUTBOX).coalesce(1).write.parquet(path)
    return path


def read_topic_keys(spark, settings, topic):
    return sorted(
        key
        for (key,) in collect_rows(settings.topic(spark, topic).read(), "record_key")
    )


def create_archived_orders(spark, *orders):
    """Create a DataFrame of archived orders from (user, price, seconds) tuples."""
    return create_dataframe(
        spark,
        ORDER_SCHEMA,
        [("o", user, "tea", 1, price, at(seconds)) for user, price, seconds in orders],
    )


def test_publish_routes_outbox_events_and_is_idempotent(spark, scenario, outbox_path):
    settings = scenario.settings(
        publish.PublishSettings, outbox_path=outbox_path, run_id="daily/at=12:00"
    )
    for _ in range(2):
        publish.publish_outbox(spark, settings)
    orders_df = (
        settings.topic(spark, settings.orders_topic).read().orderBy("record_offset")
    )
    assert collect_rows(orders_df, "record_value", "record_time")[0] == (
        OUTBOX[0][3].encode(),
        at(0),
    )
    assert read_topic_keys(spark, settings, settings.orders_topic) == [
        b"o1",
        b"o3",
        b"o4",
    ]
    assert read_topic_keys(spark, settings, settings.payments_topic) == [b"o1"]
    [rejected] = collect_rows(
        publish.rejected_events_table(spark, scenario.output_dir).read()
    )
    assert rejected[:7] == (*OUTBOX[2], "minimum", (("quantity", "minimum"),))


def test_publish_to_file_topics_uses_single_pass_and_recovers_from_crash(
    spark, scenario, outbox_path, monkeypatch
):
    commits = []

    def fail_after_first_commit(table, *args, original_adopt=BatchTable.adopt):
        if commits:
            raise OSError("lost the disk")
        commits.append(original_adopt(table, *args))

    settings = scenario.settings(
        publish.PublishSettings, outbox_path=outbox_path, run_id="nightly"
    )
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("the outbox was cached")
    )
    jobs_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the disk"):
        patch.setattr(BatchTable, "adopt", fail_after_first_commit)
        publish.publish_outbox(spark, settings)
    assert (
        len(set(spark.sparkContext.statusTracker().getJobIdsForGroup()) - jobs_before)
        <= 1
    )
    publish.publish_outbox(spark, settings)
    assert read_topic_keys(spark, settings, settings.orders_topic) == [
        b"o1",
        b"o3",
        b"o4",
    ]
    assert read_topic_keys(spark, settings, settings.payments_topic) == [b"o1"]
    assert publish.rejected_events_table(spark, scenario.output_dir).read().count() == 1


def test_publish_validates_against_configured_schema(
    spark, scenario, outbox_path, tmp_path
):
    schema = json.loads(
        resources.files(contracts).joinpath("order.schema.json").read_text()
    )
    schema["properties"]["quantity"]["minimum"] = 2
    schema_path = tmp_path / "bulk.json"
    schema_path.write_text(json.dumps(schema))
    settings = scenario.settings(
        publish.PublishSettings,
        outbox_path=outbox_path,
        order_schema_path=str(schema_path),
    )
    publish.publish_outbox(spark, settings)
    assert read_topic_keys(spark, settings, settings.orders_topic) == [b"o4"]


def test_strict_publish_stops_only_producer_with_invalid_event(
    spark, scenario, outbox_path
):
    settings = scenario.settings(publish.PublishSettings, outbox_path=outbox_path)
    report_df = publish.publish_until_fault(spark, settings)
    assert bag_of(report_df) == multiset(
        (7, 1, 1, 3, 2, "minimum"), (8, 1, 0, None, 0, None)
    )
    assert read_topic_keys(spark, settings, settings.orders_topic) == [b"o1", b"o4"]


def test_relay_publishes_each_outbox_file_exactly_once(spark, scenario, outbox_path):
    settings = scenario.settings(OutboxRelaySettings, outbox_path=outbox_path)
    scenario.crash_after_catching_up(start_outbox_relay, settings)
    create_dataframe(
        spark, OUTBOX_SCHEMA, [(6, 8, "order", order("o5"), at(3))]
    ).write.mode("append").parquet(outbox_path)
    scenario.catch_up(start_outbox_relay, settings)
    assert read_topic_keys(spark, settings, settings.orders_topic) == [
        b"o1",
        b"o3",
        b"o4",
        b"o5",
    ]
    assert publish.rejected_events_table(spark, scenario.output_dir).read().count() == 1


def test_system_raises_and_stops_all_streams_when_one_fails(
    spark, scenario, outbox_path, monkeypatch
):
    def fail_append(*_):
        raise OSError("the history is full")

    monkeypatch.setattr(MetricsHistory, "append", fail_append)
    settings = scenario.settings(
        system.SystemSettings, outbox_path=outbox_path, trigger_interval="1 second"
    )
    with pytest.raises(StreamingQueryException, match="the history is full"):
        system.run_system(spark, settings)
    assert not spark.streams.active


def test_backfill_matches_streaming_output_for_republished_archives(
    spark, scenario, awkward_dir, tmp_path
):
    archive_paths = {
        f"{name}_path": table_path(awkward_dir, name)
        for name in ("order_archive", "payment_archive")
    }
    backfill.run_republication(
        spark, scenario.settings(backfill.RepublishSettings, **archive_paths)
    )
    stream_settings = scenario.settings(EnrichmentSettings)
    scenario.catch_up(start_enrichment, stream_settings)
    batch_settings = scenario.settings(
        backfill.EnrichmentBackfillSettings,
        output_topic=str(tmp_path / "bulk"),
        **archive_paths,
    )
    backfill.run_enrichment_backfill(spark, batch_settings)

    batch_rows, stream_rows = (
        bag_of(decode_enriched(settings.topic(spark, settings.output_topic).read()))
        for settings in (batch_settings, stream_settings)
    )
    assert batch_rows and batch_rows == stream_rows


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_upsert(*_):
        raise OSError("lost the disk")

    output_dir = str(tmp_path)
    orders_df = create_archived_orders(spark, ("a", 1.0, 0), (None, 3.0, 0))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the disk"):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        backfill.merge_backfill(orders_df, output_dir)
    for action in ("inserted", "unchanged"):
        assert collect_rows(backfill.merge_backfill(orders_df, output_dir)) == [
            (at(0), "a", 1, 1, action)
        ]
    assert bag_of(
        backfill.merge_quarantine_table(spark, output_dir).read(), "id", "user_name"
    ) == multiset((1, None), (2, None))


def test_compaction_is_idempotent_and_partitions_by_date(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "order_metrics")
    first_result, second_result = (
        bag_of(compaction.compact_history(history_df, str(tmp_path))) for _ in range(2)
    )
    compacted_df = compaction.read_compacted_history(spark, str(tmp_path))
    assert first_result == second_result
    assert bag_of(serving.latest_metrics(compacted_df)) == bag_of(
        serving.latest_metrics(history_df)
    )
    files = collect_rows(
        compacted_df.filter("window_date = '2025-02-26'"), F.input_file_name()
    )
    assert files and all("window_date=2025-02-26" in file for (file,) in files)


def test_topic_compaction_preserves_latest_records_and_quarantines_null_keys(
    spark, scenario
):
    latest = record("new", seconds=0, offset=2, key=b"k")
    other_partition = record("apart", offset=1, partition=1, key=b"k")
    keyless = record("no key", offset=5)
    deleted = [record("gone", offset=3, key=b""), record(None, offset=4, key=b"")]
    records = [
        record("old", seconds=9, offset=1, key=b"k"),
        latest,
        other_partition,
        keyless,
        *deleted,
    ]
    settings = scenario.settings(
        compaction.TopicCompactionSettings, source_topic=str(scenario.folder / "orders")
    )
    settings.topic(spark, settings.source_topic).publish(
        create_dataframe(spark, RECORD_SCHEMA, records)
    )
    assert bag_of(compaction.run_topic_compaction(spark, settings)) == multiset(
        (*latest, 1), (*other_partition, 0)
    )
    assert collect_rows(
        compaction.keyless_records_table(spark, scenario.output_dir).read_newest()
    ) == [keyless]


def test_topic_compaction_without_offsets_orders_by_arrival_then_record_time(
    spark, tmp_path
):
    versions = [("first write", 9, 10), ("last", 5, 20), ("same write", 4, 20)]
    records = [
        record(value, seconds, None, arrival_seconds, key=b"k")
        for value, seconds, arrival_seconds in versions
    ]
    snapshot_df = compaction.compact_topic(
        create_dataframe(spark, RECORD_SCHEMA, records), str(tmp_path)
    )
    assert collect_rows(snapshot_df, "record_value", "superseded") == [(b"last", 2)]


def test_latest_view_reflects_new_revisions_and_leaderboard_is_sorted(spark, tmp_path):
    path = str(tmp_path / "it's `here`")

    def append_revisions(*revisions):
        rows = [
            (revision_id, at(start), at(start + 60), user, 1, revenue, None)
            for revision_id, start, user, revenue in revisions
        ]
        create_dataframe(spark, SCHEMAS["order_metrics"], rows).write.mode(
            "append"
        ).parquet(path)

    def read_leaderboard():
        return collect_rows(
            serving.rank_by_revenue(spark.table(serving.LATEST_VIEW)),
            "place",
            "user_name",
        )

    append_revisions((1, 0, "b", 4), (2, 60, "a", 5), (3, 0, "B", 4))
    serving.create_latest_view(spark, path)
    assert read_leaderboard() == [(1, "a"), (2, "B"), (3, "b")]
    append_revisions((4, 60, "a", 3), (5, 0, "a", 26))
    assert read_leaderboard() == [(1, "B"), (2, "b"), (3, "a")]
