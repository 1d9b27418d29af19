import uuid
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from orderflow.operators.windows import TOTAL_SCHEMA
from orderflow.sinks import keyed_table
from orderflow.sinks.batch_table import BatchTable
from orderflow.sinks.history import MetricsHistory
from orderflow.sinks.keyed_table import KeyedTable
from tests.samples import NAN, at, multiset, bag_of, create_dataframe, collect_rows

# Placeholder URL; the tests never connect to it.
POSTGRES_URL = "jdbc:postgresql://db.invalid/metrics"


def create_totals_df(spark, *rows):
    """Build window totals from (minute, user, revenue) tuples, each with an order count of one."""
    windowed_rows = [
        (at(60 * minute), at(60 * minute + 60), user, 1, revenue)
        for minute, user, revenue in rows
    ]
    return create_dataframe(spark, TOTAL_SCHEMA, windowed_rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), "id bigint").create()


def test_retried_append_is_idempotent_across_writers(spark, table):
    assert table.append(spark.range(1), "first") == 1
    assert table.append(spark.range(5, 7), "second") == 2
    assert (
        BatchTable(spark, table.path, "id bigint").append(spark.range(5, 7), "second")
        == 2
    )
    assert bag_of(table.read()) == multiset((0, 1), (5, 2), (6, 2))
    assert bag_of(table.read_newest()) == multiset((5,), (6,))


def test_failed_append_commits_no_rows(spark, table):
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, "first")
    assert table.read().isEmpty()
    assert table.append(spark.range(2), "first") == 1
    assert table.read().count() == 2


def test_append_raises_on_write_conflict(spark, table):
    table.append(spark.range(1), "ours")
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(spark.range(1), "theirs", number=1)


def test_upserts_keep_latest_row_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", 2)
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"]).create()
    assert table.read().isEmpty()
    expected = {}
    for version, keys in enumerate(
        [["a", "b"], ["a"], [None, "b"], ["c"], ["a", None], [], ["c"]]
    ):
        for _ in range(2):
            table.upsert(
                create_dataframe(
                    spark, schema, [(key, version) for key in keys]
                ).coalesce(1),
                f"batch-{version}",
            )
        expected |= {
            key: (key, version, expected.get(key, (key, 0, 0))[2] + 1) for key in keys
        }
        assert bag_of(table.read()) == multiset(*expected.values())
    assert len(table.read().inputFiles()) == 3


def test_history_quarantines_rows_that_violate_constraints(spark, tmp_path):
    start_time = datetime.now(timezone.utc)
    history = MetricsHistory(spark, str(tmp_path)).create()
    valid_rows = [(0, "", -0.01), (0, "🥟" * 100, 99_999_999.99)]
    history.append(
        create_totals_df(
            spark,
            *valid_rows,
            (0, None, None),
            (0, "x" * 101, 1.0),
            (0, "a", NAN),
            (0, "b", -1e8),
        )
    )
    assert bag_of(history.read(), "user_name", "revenue", "id") == multiset(
        ("", Decimal("-0.01"), 1), ("🥟" * 100, Decimal("99999999.99"), 1)
    )
    assert bag_of(history.quarantine.read(), "user_name", "reasons") == multiset(
        (None, ("user_null", "revenue_null")),
        ("x" * 101, ("user_too_long",)),
        ("a", ("revenue_range",)),
        ("b", ("revenue_range",)),
    )
    assert all(
        written_at >= start_time
        for (written_at,) in collect_rows(history.read_with_quarantine(), "written_at")
    )


@pytest.mark.parametrize("failing", ["revisions", "quarantine"])
def test_retry_recovers_from_crash_between_quarantine_and_history_writes(
    spark, tmp_path, monkeypatch, failing
):
    def fail_append(*_):
        raise OSError("lost the disk")

    batch = create_totals_df(spark, (0, "ann", 1.0), (0, None, 2.0))
    failing_history = MetricsHistory(spark, str(tmp_path)).create()
    monkeypatch.setattr(getattr(failing_history, failing), "append", fail_append)
    with pytest.raises(OSError, match="lost the disk"):
        failing_history.append(batch, "batch")
    history = MetricsHistory(spark, str(tmp_path))
    history.append(batch, "batch")
    assert bag_of(history.read_with_quarantine(), "user_name", "id") == multiset(
        ("ann", 1), (None, 1)
    )


def test_quarantine_and_history_ids_stay_aligned_across_valid_batches(spark, tmp_path):
    history = MetricsHistory(spark, str(tmp_path))
    for batch_index, revenue in enumerate([1.0, 2e8, 3.0, 4.0, 5e8]):
        for _ in range(2):
            history.append(
                create_totals_df(spark, (0, "ann", revenue)), f"batch-{batch_index}"
            )
    actual = collect_rows(
        history.read_with_quarantine().orderBy("id"), "id", "is_stored"
    )
    assert actual == [(1, True), (2, False), (3, True), (4, True), (5, False)]
