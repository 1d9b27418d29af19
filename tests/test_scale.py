"""Test scalability and fault tolerance: physical plan structure and recovery from task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderflow.jobs.backfill import backfill_history
from orderflow.plans.catalog import PLANS
from orderflow.reports import payments
from orderflow.sources.tables import read_archives
from tests.samples import bag_of, physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir, as_if_large):
    return lambda name: physical_plan(PLANS[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_orders", 0),
        ("validate_orders", 0),
        ("amount_due", 0),
        ("window_metrics_backfill", 1),
        ("latest_metrics", 1),
        ("enrichment_backfill", 2),
    ],
)
def test_core_plans_have_minimal_shuffles_and_no_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [("decode_orders", "from_json("), ("validate_orders", "parseJson(")],
)
def test_payload_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


@pytest.mark.parametrize(
    "name", ["window_metrics_backfill", "latest_metrics", "duplicate_delivery_report"]
)
def test_partial_aggregation_precedes_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.index("partial_") < re.search(r"\(\d+\) Exchange", plan).start()


def test_enrichment_backfill_salts_hot_join_keys(plan_of):
    assert re.search(
        r"hashpartitioning\(order_id#\d+, order_piece#\d+, payment_piece",
        plan_of("enrichment_backfill"),
    )


def test_heavy_user_sketches_are_built_per_scan_task_and_merged_in_two_stages(plan_of):
    plan = plan_of("approx_heavy_users")
    assert "Coalesce" not in plan and len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_leaderboard_avoids_redundant_global_sort(plan_of):
    assert "rangepartitioning" not in plan_of("revenue_leaderboard")


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(window_start",
        plan_of("history_range_lookup"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time",
        plan_of("metrics_reconciliation"),
    )
    pruned_schema = (
        "struct<user_name:string,quantity:int,price:double,event_time:timestamp>"
    )
    assert f"ReadSchema: {pruned_schema}" in plan_of("window_metrics_backfill")


def with_lost_tasks(rows):
    """Return the same rows, making each task that reads them fail its first attempt after emitting its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.repartition(3, F.hash(*rows.columns)).mapInArrow(fail_once, rows.schema)


@pytest.mark.usefixtures("as_if_large")
def test_skew_handling_recovers_from_task_failures(spark, awkward_dir):
    tables = read_archives(spark, awkward_dir)
    assert bag_of(
        payments.find_unmatched_payments(*map(with_lost_tasks, tables))
    ) == bag_of(payments.find_unmatched_payments(*tables))


def test_writes_recover_from_task_failures(spark, awkward_dir, tmp_path):
    orders, _ = read_archives(spark, awkward_dir)
    retried_df, baseline_df = (
        backfill_history(rows, str(tmp_path / name))
        .read_with_quarantine()
        .drop("written_at")
        for name, rows in (("shaky", with_lost_tasks(orders)), ("steady", orders))
    )
    assert bag_of(retried_df) == bag_of(baseline_df)
