"""Micro-batch tests for the streams that join orders and payments."""

import pytest
from pyspark.sql import functions as F

from orderflow.jobs.system import StreamPairSettings
from orderflow.operators.enrichment import decode_enriched
from orderflow.plans import bounded
from orderflow.plans.enrichment import order_enrichment_restart
from orderflow.streaming import enrichment, order_status, runtime
from orderflow.streaming.enrichment import EnrichmentSettings, start_enrichment
from orderflow.streaming.health import HealthLog
from orderflow.streaming.metrics import read_history, start_metrics
from orderflow.workspace import session_conf
from tests.samples import (
    at,
    multiset,
    bag_of,
    order,
    payment,
    record,
    collect_rows,
    write_tables,
)


def read_published_ids(spark, settings):
    return bag_of(
        decode_enriched(settings.topic(spark, settings.output_topic).read()),
        "order_id",
        "payment_id",
    )


def state_partitions(spark, checkpoint_dir):
    return (
        spark.read.format("state-metadata")
        .load(str(checkpoint_dir))
        .first()["numPartitions"]
    )


def get_max_stage_tasks(spark, query):
    """Wait for the query to process its backlog and return the maximum task count across its stages."""
    runtime.await_streams(query)
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


@pytest.fixture
def small_partitions(spark, monkeypatch):
    """Lower the partition sizing thresholds so that a few dozen records count as a large backlog."""
    monkeypatch.setattr(runtime, "_RECORDS_PER_PARTITION", 20)
    monkeypatch.setattr(runtime, "_LARGE_BACKLOG", 50)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_join_bounds_are_inclusive_regardless_of_arrival_order(spark, scenario):
    settings = scenario.settings(EnrichmentSettings)
    delays = {
        "same time": 0,
        "at the bound": 180,
        "too late": 180.001,
        "too early": -0.001,
    }
    scenario.send(
        "payments",
        *[
            (payment("o1", payment_id), seconds)
            for payment_id, seconds in delays.items()
        ],
    )
    scenario.send(
        "payments", (payment("unknown", "orphan"), 5), (payment(None, "keyless"), 5)
    )
    scenario.catch_up(start_enrichment, settings)
    assert not read_published_ids(spark, settings)
    scenario.send("orders", (order("o1"), 0), (order("unpaid"), 0))
    scenario.catch_up(start_enrichment, settings)
    assert read_published_ids(spark, settings) == multiset(
        ("o1", "same time"), ("o1", "at the bound")
    )


def test_slower_topic_watermark_controls_late_drops_and_state_eviction(
    spark, scenario, tmp_path
):
    health_log = HealthLog(spark, str(tmp_path / "health"))
    batches = [
        ("orders", (order("o1"), 0), (order("ahead"), 1_200)),
        ("payments", (payment("o1", "first"), 1)),
        (
            "payments",
            (payment("o1", "in time"), 2),
            (payment(None, "moves time on"), 1_200),
        ),
        ("payments", (payment("o1", "dropped"), 3)),
    ]
    with scenario.running(
        start_enrichment, EnrichmentSettings, health_dir=str(tmp_path / "health")
    ) as query:
        for batch in batches:
            scenario.send(*batch)
            query.processAllAvailable()
        health_log.record(query)

    assert read_published_ids(spark, scenario.settings(EnrichmentSettings)) == multiset(
        ("o1", "first"), ("o1", "in time")
    )
    last_batch_df = health_log.read().orderBy(F.desc("batch_id")).limit(1)
    # The buffered order and the dropped late payment are each counted twice, once per salt bucket.
    metrics = collect_rows(
        last_batch_df, "state_rows", "state_inputs_dropped", "late_records", "watermark"
    )
    assert metrics == [(2, 2, 1, at(1_080))]


def test_crash_recovery_does_not_publish_duplicates(spark, scenario):
    settings = scenario.settings(EnrichmentSettings)
    scenario.send("orders", (order("o1"), 0))
    scenario.send("payments", (payment("o1", "p1"), 1))
    scenario.crash_after_catching_up(start_enrichment, settings)
    scenario.send("payments", (payment("o1", "p2"), 2))
    scenario.catch_up(start_enrichment, settings)
    assert read_published_ids(spark, settings) == multiset(("o1", "p1"), ("o1", "p2"))


@pytest.mark.usefixtures("small_partitions")
def test_large_backlog_increases_state_partitions_and_resumes_from_snapshots(
    spark, scenario
):
    settings = scenario.settings(EnrichmentSettings, state_partitions=None)
    scenario.send("orders", *[(order(f"o{n}"), 0) for n in range(50)])
    scenario.send("payments", *[(payment(f"o{n}", f"p{n}"), 1) for n in range(25)])
    scenario.crash_after_catching_up(start_enrichment, settings)
    scenario.send("payments", *[(payment(f"o{n}", f"p{n}"), 2) for n in range(25, 50)])
    scenario.catch_up(start_enrichment, settings)
    assert read_published_ids(spark, settings) == multiset(
        *[(f"o{n}", f"p{n}") for n in range(50)]
    )
    assert state_partitions(spark, settings.checkpoint_dir) == 4
    assert not list(scenario.folder.rglob("*.changelog"))
    order_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(settings.checkpoint_dir)
    )
    assert order_state_df.count() == 50 * settings.join_pieces


@pytest.mark.usefixtures("small_partitions")
def test_large_backlog_coalesces_state_partitions_to_limit_tasks_per_core(
    spark, scenario, capsys
):
    cores = spark.sparkContext.defaultParallelism
    indices = range(50 * cores)
    pair_settings = scenario.settings(StreamPairSettings, state_partitions=None)
    metrics_settings = pair_settings.for_stream("metrics")
    join_settings = pair_settings.for_stream("enrichment")
    scenario.send("orders", *[(order(f"o{n}", f"user-{n}"), 0) for n in indices])
    scenario.send("payments", *[(payment(f"o{n}", "first"), 1) for n in indices])
    for start_stream, settings in (
        (start_metrics, metrics_settings),
        (start_enrichment, join_settings),
    ):
        assert get_max_stage_tasks(spark, start_stream(spark, settings)) == 3 * cores
        assert state_partitions(spark, settings.checkpoint_dir) == 5 * cores
    assert capsys.readouterr().out.count("user-") == len(indices)
    assert bag_of(
        read_history(spark, pair_settings), "user_name", "order_count"
    ) == multiset(*[(f"user-{n}", 1) for n in indices])

    scenario.send("payments", *[(payment(f"o{n}", "second"), 2) for n in indices])
    assert (
        get_max_stage_tasks(spark, start_enrichment(spark, join_settings)) == 3 * cores
    )
    assert read_published_ids(spark, join_settings) == multiset(
        *[(f"o{n}", attempt) for n in indices for attempt in ("first", "second")]
    )


@pytest.mark.usefixtures("small_partitions")
def test_max_batch_tasks_conf_limits_task_count(spark, scenario):
    settings = scenario.settings(EnrichmentSettings, state_partitions=None)
    scenario.send("orders", *[(order(f"o{n}"), 0) for n in range(50)])
    scenario.send("payments", *[(payment(f"o{n}", f"p{n}"), 1) for n in range(50)])
    with session_conf(spark, {"spark.orderflow.maxBatchTasks": "2"}):
        assert get_max_stage_tasks(spark, start_enrichment(spark, settings)) == 2
    assert state_partitions(spark, settings.checkpoint_dir) == 5
    assert read_published_ids(spark, settings) == multiset(
        *[(f"o{n}", f"p{n}") for n in range(50)]
    )


@pytest.mark.usefixtures("small_partitions")
def test_coalesced_partitions_emit_all_unpaid_orders(spark, scenario):
    settings = scenario.settings(enrichment.UnpaidOrderSettings, state_partitions=None)
    scenario.send(
        "orders", *[(order(f"o{n}"), 0) for n in range(60)], (order("later"), 3600)
    )
    scenario.send(
        "payments",
        *[(payment(f"o{n}"), 1) for n in range(30)],
        (payment("later"), 3600),
    )
    with session_conf(spark, {"spark.orderflow.maxBatchTasks": "2"}):
        scenario.catch_up(enrichment.start_unpaid_orders, settings)
    unpaid_df = enrichment.unpaid_orders_table(spark, scenario.output_dir).read()
    assert bag_of(unpaid_df, "order_id", "event_time") == multiset(
        *[(f"o{n}", at(0)) for n in range(30, 60)]
    )


@pytest.mark.usefixtures("small_partitions")
def test_tasks_are_not_capped_by_current_cores_with_dynamic_allocation(spark, scenario):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    settings = scenario.settings(StreamPairSettings, state_partitions=num_partitions)
    scenario.send("orders", *[(order(f"o{n}"), 0) for n in range(60)])
    dynamic_conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_conf(spark, dynamic_conf):
            assert (
                get_max_stage_tasks(spark, start_metrics(spark, settings))
                == num_partitions
            )


@pytest.mark.usefixtures("small_partitions")
def test_state_partition_sizing_includes_records_after_restart(
    spark, tmp_path, monkeypatch
):
    orders = [record(order(f"o{n}"), 30 if n else 0, n) for n in range(30)]
    payments = [record(payment(f"o{n}"), 40, n, topic="payments") for n in range(30)]
    data_dir = write_tables(tmp_path, order_topic=orders, payment_topic=payments)
    monkeypatch.setattr(
        bounded, "scratch_folder", lambda spark, purpose: str(tmp_path / "run")
    )
    enriched_df = order_enrichment_restart(spark, data_dir)
    assert bag_of(enriched_df, "run_no", "order_id") == multiset(
        *[(2, f"o{n}") for n in range(30)]
    )
    assert state_partitions(spark, tmp_path / "run" / "checkpoint") == 3


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize(
    "choice",
    [
        {"state_partitions": 2},
        {"max_files_per_trigger": 1},
        {"trigger_interval": "10 seconds"},
    ],
)
def test_backlog_sizing_is_skipped_with_explicit_partitions_rate_limit_or_trigger_interval(
    spark, scenario, choice
):
    scenario.send("orders", *[(order(f"o{n}"), 0) for n in range(100)])
    settings = scenario.settings(
        EnrichmentSettings, **{"state_partitions": None, **choice}
    )
    assert settings.partitions(spark, settings.backlog(spark)) == 2


def test_hot_keys_appearing_after_first_run_are_salted_and_joined_correctly(
    spark, scenario
):
    settings = scenario.settings(EnrichmentSettings, state_partitions=6, join_pieces=3)
    scenario.catch_up(start_enrichment, settings)

    indices = range(600)
    scenario.send("orders", (order("stuck"), 60))
    scenario.send(
        "orders",
        *[(order("resent"), 60)] * 300,
        *[(order(f"o{n}"), 0) for n in indices],
    )
    scenario.send(
        "payments",
        *[(payment("stuck", "again"), 61)] * 300,
        *[(payment(f"x{n}"), 0) for n in indices],
    )
    scenario.catch_up(start_enrichment, settings)
    for side, hot_key in {"left": "resent", "right": "stuck"}.items():
        state_df = (
            spark.read.format("statestore")
            .option("joinSide", side)
            .load(settings.checkpoint_dir)
        )
        hot_key_df = state_df.filter(F.col("key.field0") == hot_key)
        salted_key_counts = bag_of(hot_key_df, "key")
        assert (
            len(salted_key_counts) == 9
            and salted_key_counts.total() == 900
            and max(salted_key_counts.values()) < 150
        )
        assert len(bag_of(hot_key_df, "partition_id")) >= 3

    scenario.send("orders", (order("stuck"), 60.5))
    scenario.send("payments", (payment("resent", "once"), 62))
    scenario.catch_up(start_enrichment, settings)
    assert read_published_ids(spark, settings) == {
        ("stuck", "again"): 600,
        ("resent", "once"): 300,
    }
    with pytest.raises(ValueError, match="join_pieces was 3"):
        start_enrichment(spark, scenario.settings(EnrichmentSettings, join_pieces=2))


@pytest.mark.parametrize("pieces", [1, 2, 4])
def test_duplicates_of_paid_order_are_not_reported_as_unpaid(spark, scenario, pieces):
    scenario.send(
        "orders",
        *[(order("paid"), 0)] * 20,
        *[(order("unpaid"), 0)] * 20,
        (order("later"), 900),
    )
    scenario.send("payments", (payment("paid"), 5), (payment("other"), 900))
    settings = scenario.settings(enrichment.UnpaidOrderSettings, join_pieces=pieces)
    scenario.catch_up(enrichment.start_unpaid_orders, settings)
    assert bag_of(
        enrichment.unpaid_orders_table(spark, scenario.output_dir).read(), "order_id"
    ) == {("unpaid",): 20}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("attempts", [1, 600], ids=["even", "hot"])
def test_unpaid_order_is_emitted_once_after_join_window_expires(
    spark, scenario, attempts
):
    settings = scenario.settings(enrichment.UnpaidOrderSettings)
    table = enrichment.unpaid_orders_table(spark, scenario.output_dir)
    scenario.send(
        "orders",
        (order("stuck"), 0),
        (order("stuck"), 20),
        (order("stuck"), 40),
        (order("alone"), 0),
    )
    scenario.send(
        "payments",
        *[(payment("stuck"), n / 100) for n in range(attempts)],
        (payment("stuck"), 30),
    )
    scenario.catch_up(enrichment.start_unpaid_orders, settings)
    assert table.read().isEmpty()

    scenario.send("orders", (order("still waiting"), 900))
    scenario.send("payments", (payment("other"), 900))
    scenario.catch_up(enrichment.start_unpaid_orders, settings)
    assert bag_of(table.read(), "order_id", "event_time") == multiset(
        ("stuck", at(40)), ("alone", at(0))
    )


def test_order_status_handles_out_of_order_events_and_deduplicates_attempts(
    spark, scenario
):
    settings = scenario.settings(order_status.OrderStatusSettings)

    def read_statuses():
        status_df = order_status.order_status_table(spark, scenario.output_dir).read()
        return bag_of(status_df, "order_id", "attempts", "last_status", "order_state")

    scenario.send(
        "payments",
        (payment("o1", "p1", "failed"), 5),
        (payment("o1", "p1", "failed"), 5),
    )
    scenario.crash_after_catching_up(order_status.start_order_status, settings)
    assert read_statuses() == multiset(("o1", 1, "failed", "orphan"))

    scenario.send("orders", (order("o1"), 0), (order("o2"), 0))
    scenario.catch_up(order_status.start_order_status, settings)
    assert read_statuses() == multiset(
        ("o1", 1, "failed", "open"), ("o2", 0, None, "unpaid")
    )

    scenario.send(
        "payments",
        (payment("o1", "p1", "failed"), 90_000),
        (payment("o1", "p2", "success"), 9),
    )
    scenario.catch_up(order_status.start_order_status, settings)
    assert read_statuses() == multiset(
        ("o1", 2, "failed", "paid"), ("o2", 0, None, "unpaid")
    )
