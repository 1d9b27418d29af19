"""Micro-batch tests for the metrics stream and its variants."""

import json
import logging
import uuid

import pytest
from orderflow.plans.publishing import live_broker_jobs
from orderflow.sinks import fan_out
from orderflow.sinks.history import MetricsHistory
from orderflow.streaming import late_orders, totals
from orderflow.streaming.metrics import MetricsSettings, read_history, start_metrics
from orderflow.workspace import session_conf
from tests.samples import (
    at,
    multiset,
    bag_of,
    create_dataframe,
    order,
    record,
    collect_rows,
    write_tables,
)

TOTALS_COLUMNS = ("window_start", "user_name", "order_count", "revenue")


def make_order_event(user, seconds, price):
    return order(user=user, price=price), seconds


@pytest.fixture
def fetched_sizes(spark, monkeypatch):
    """Record the length of each string or binary value fetched to the driver through toLocalIterator."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def iterate_and_record_sizes(df, *args, **kwargs):
        for row in original_to_local_iterator(df, *args, **kwargs):
            sizes.extend(
                len(value)
                for value in row
                if isinstance(value, (str, bytes, bytearray))
            )
            yield row

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", iterate_and_record_sizes)
    return sizes


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Return a data directory with one order for each of 60,000 users."""
    orders = [record(order(f"o{n}", f"user-{n}"), 0, n) for n in range(60_000)]
    return write_tables(tmp_path_factory.mktemp("crowded"), order_topic=orders)


def parse_console_users(stdout):
    return multiset(
        *[
            json.loads(line)["user_name"]
            for line in stdout.splitlines()
            if line.startswith("{")
        ]
    )


def test_running_totals_are_appended_to_history_until_window_closes(spark, scenario):
    batches = [
        [make_order_event("a", 5, 20), make_order_event("b", 59.999, 4)],
        [make_order_event("a", 40, 5), make_order_event("a", 60, 3)],
        [make_order_event("b", 89.999, 8)],
        [make_order_event("a", 10, 1), make_order_event("b", 90, 1)],
        [make_order_event("a", 20, 100), make_order_event("a", 61, 2)],
    ]
    with scenario.running(start_metrics, MetricsSettings) as query:
        assert query.name == "order_metrics"
        for batch in batches:
            scenario.send("orders", *batch)
            query.processAllAvailable()
    assert bag_of(
        MetricsHistory(spark, scenario.output_dir).read(), "id", *TOTALS_COLUMNS
    ) == multiset(
        (1, at(0), "a", 1, 20),
        (1, at(0), "b", 1, 4),
        (2, at(0), "a", 2, 25),
        (2, at(60), "a", 1, 3),
        (3, at(60), "b", 1, 8),
        (4, at(0), "a", 3, 26),
        (4, at(60), "b", 2, 9),
        (5, at(60), "a", 2, 5),
    )


def test_console_output_is_not_truncated_and_empty_batches_are_skipped(
    spark, scenario, capsys, caplog
):
    settings = scenario.settings(MetricsSettings, max_files_per_trigger=1)
    scenario.send("orders", make_order_event("long-" * 15, 0, 1))
    scenario.send("orders", ("no JSON", 1))
    with caplog.at_level(logging.INFO, logger="orderflow"):
        scenario.catch_up(start_metrics, settings)
    stdout = capsys.readouterr().out
    assert "long-" * 15 in stdout
    assert stdout.count("Batch") == caplog.text.count("wrote 1 rows") == 1
    history = MetricsHistory(spark, scenario.output_dir)
    assert (history.revisions.writes(), history.quarantine.writes()) == ([1], [])


@pytest.mark.parametrize(("console_rows", "printed"), [(None, 30), (7, 7), (0, 0)])
def test_console_sink_audit_counts_printed_rows(
    spark, scenario, capsys, console_rows, printed
):
    scenario.send(
        "orders", *[make_order_event(f"user-{n}", 0, 1) for n in range(30)] * 2
    )
    settings = scenario.settings(
        totals.AuditedTotalsSettings, console_rows=console_rows
    )
    scenario.catch_up(totals.start_audited_totals, settings)
    assert (
        sum("user-" in line for line in capsys.readouterr().out.splitlines()) == printed
    )
    audit_rows = bag_of(
        totals.sink_accounts(spark, scenario.output_dir),
        "sink_name",
        "rows_written",
        "orders_covered",
    )
    assert audit_rows == multiset(
        ("console", printed, 2 * printed), ("history", 30, 60)
    )


def test_concurrent_streams_print_all_totals_with_reduced_driver_transfer(
    spark, crowded_dir, fetched_sizes, capsys
):
    counts = dict(
        collect_rows(live_broker_jobs(spark, crowded_dir), "stage", "row_count")
    )
    stdout = capsys.readouterr().out
    assert counts["order_records"] == counts["metric_revisions"] == 60_000
    assert parse_console_users(stdout) == {f"user-{n}": 1 for n in range(60_000)}
    assert 0 < sum(fetched_sizes) < len(stdout) / 10


@pytest.mark.parametrize(("max_rows", "receipt"), [(None, (7, 28)), (5, (5, 15))])
def test_compression_does_not_change_console_output_or_counts(
    spark, capsys, monkeypatch, max_rows, receipt
):
    names = [
        None,
        "",
        "two\nlines",
        'a "quote"',
        "Zo\u00eb \U0001f35c",
        "nul\0",
        "long-" * 400,
    ]
    df = create_dataframe(
        spark, "user_name string, order_count bigint", zip(names, range(1, 8))
    ).coalesce(2)
    batch = fan_out.Batch(df, 0, len(names), "first")
    assert fan_out.print_totals(batch, max_rows) == receipt
    uncompressed_stdout = capsys.readouterr().out
    monkeypatch.setattr(fan_out, "_MAX_PLAIN_LINES", 0)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert fan_out.print_totals(batch, max_rows) == receipt
    assert capsys.readouterr().out == uncompressed_stdout


def test_stream_compacts_history_and_retry_of_compacted_batch_is_idempotent(
    spark, scenario
):
    settings = scenario.settings(MetricsSettings, fold_every=2)
    for run_stream in (
        scenario.catch_up,
        scenario.crash_after_catching_up,
        scenario.catch_up,
    ):
        scenario.send("orders", make_order_event("a", 0, 1))
        run_stream(start_metrics, settings)
    history_rows = bag_of(
        read_history(spark, settings), "id", "order_count", "is_folded"
    )
    assert history_rows == multiset((1, 1, True), (2, 2, True), (3, 3, False))


def test_batch_retried_after_crash_is_counted_once(spark, scenario):
    settings = scenario.settings(MetricsSettings)
    scenario.send("orders", make_order_event("a", 0, 1), make_order_event(None, 0, 7))
    scenario.crash_after_catching_up(start_metrics, settings)
    scenario.send("orders", make_order_event("a", 1, 2))
    scenario.catch_up(start_metrics, settings)
    assert bag_of(
        MetricsHistory(spark, scenario.output_dir).read_with_quarantine(),
        *TOTALS_COLUMNS,
    ) == multiset((at(0), "a", 1, 1), (at(0), None, 1, 7), (at(0), "a", 2, 3))


def test_checkpoint_allows_watermark_delay_change_but_rejects_window_duration_change(
    scenario,
):
    def run_stream(**overrides):
        scenario.send("orders", make_order_event("a", 0, 1))
        scenario.catch_up(
            start_metrics, scenario.settings(MetricsSettings, **overrides)
        )

    run_stream()
    run_stream(window_duration="60 seconds", watermark_delay="1 hour")
    with pytest.raises(ValueError, match="window_duration was '1 minute'"):
        run_stream(window_duration="5 minutes")


def test_records_lost_to_retention_are_skipped(spark, scenario):
    settings = scenario.settings(MetricsSettings)
    scenario.send("orders", ("no JSON", 0))
    scenario.crash_after_catching_up(start_metrics, settings)
    [expired_file] = (scenario.folder / "orders").iterdir()
    expired_file.unlink()
    scenario.send("orders", make_order_event("a", 1, 2))
    scenario.catch_up(start_metrics, settings)
    assert collect_rows(read_history(spark, settings), *TOTALS_COLUMNS) == [
        (at(0), "a", 1, 2)
    ]


def test_health_log_reports_late_drops_and_closed_window_eviction(
    spark, scenario, tmp_path
):
    settings = scenario.settings(MetricsSettings, health_dir=str(tmp_path / "health"))
    for batch in (
        [
            make_order_event("a", 0, 1),
            make_order_event("b", 0, 1),
            make_order_event("a", 600, 1),
        ],
        [make_order_event("c", 1, 1)] * 3,
    ):
        scenario.send("orders", *batch)
        scenario.catch_up(start_metrics, settings)
    health_df = settings.health_log(spark).read().orderBy("batch_id")
    metrics = collect_rows(
        health_df, "input_rows", "state_rows", "state_inputs_dropped", "late_records"
    )
    assert metrics == [(3, 3, 0, 0), (0, 1, 0, 0), (3, 1, 1, 3)]
    assert collect_rows(health_df, "watermark")[-1] == (at(570),)


def test_upserts_are_idempotent_and_quarantine_null_user_totals(spark, scenario):
    settings = scenario.settings(totals.CurrentTotalsSettings)
    scenario.send(
        "orders",
        make_order_event("a", 0, 1),
        make_order_event("b", 3, 5),
        make_order_event(None, 0, 7),
    )
    scenario.crash_after_catching_up(totals.start_current_totals, settings)
    scenario.send("orders", make_order_event("a", 12, 2))
    scenario.catch_up(totals.start_current_totals, settings)
    totals_df = totals.current_totals_table(spark, scenario.output_dir).read()
    assert bag_of(totals_df, *TOTALS_COLUMNS, "revisions", "batch_start") == multiset(
        (at(0), "a", 2, 3, 2, at(10)), (at(0), "b", 1, 5, 1, at(0))
    )
    assert collect_rows(
        totals.quarantined_totals_table(spark, scenario.output_dir).read(),
        *TOTALS_COLUMNS,
    ) == [(at(0), None, 1, 7)]


def test_open_window_is_checkpointed_and_written_once_on_close(spark, scenario):
    settings = scenario.settings(totals.ClosedWindowSettings)
    table = totals.closed_windows_table(spark, scenario.output_dir)
    scenario.send(
        "orders", make_order_event("a", 0, 1), make_order_event("b", 89.999, 1)
    )
    scenario.catch_up(totals.start_closed_windows, settings)
    assert table.read().isEmpty()
    scenario.send("orders", make_order_event("a", 59, 2), make_order_event("b", 90, 1))
    scenario.catch_up(totals.start_closed_windows, settings)
    assert collect_rows(table.read(), *TOTALS_COLUMNS) == [(at(0), "a", 2, 3)]


def test_window_duration_and_slide_are_configurable(spark, scenario):
    settings = scenario.settings(
        totals.SlidingTotalsSettings,
        window_duration="20 seconds",
        window_slide="10 seconds",
    )
    scenario.send("orders", make_order_event("a", 9, 1), make_order_event("a", 10, 2))
    scenario.catch_up(totals.start_sliding_totals, settings)
    assert bag_of(
        totals.sliding_totals_table(spark, scenario.output_dir).read(), *TOTALS_COLUMNS
    ) == multiset((at(-10), "a", 1, 1), (at(0), "a", 2, 3), (at(10), "a", 1, 2))


def test_every_order_is_aggregated_or_captured_as_late_after_crash(spark, scenario):
    settings = scenario.settings(late_orders.LateOrderSettings)
    scenario.send("orders", make_order_event("a", 0, 1), make_order_event("a", 95, 2))
    scenario.crash_after_catching_up(late_orders.start_late_order_capture, settings)
    scenario.send(
        "orders", make_order_event("late", 59, 4), make_order_event("a", 61, 8)
    )
    scenario.catch_up(late_orders.start_late_order_capture, settings)
    late_df = late_orders.late_orders_table(spark, scenario.output_dir).read()
    assert collect_rows(late_df, "user_name", "mark_time") == [("late", at(65))]
    assert bag_of(
        late_orders.timely_totals(spark, scenario.output_dir), *TOTALS_COLUMNS
    ) == multiset((at(0), "a", 1, 1), (at(60), "a", 2, 10))


@pytest.mark.parametrize(
    "key",
    ["spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"],
)
def test_starting_stream_leaves_session_conf_unchanged(spark, scenario, key):
    original_value = spark.conf.get(key)
    with scenario.running(start_metrics, MetricsSettings):
        assert spark.conf.get(key) == original_value
