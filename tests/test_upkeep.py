"""Tests for topic repair, repartitioning, dead-letter redrive and state export."""

import json
import zlib
from collections import Counter

import pytest

from orderflow.jobs import redrive, repair, repartition, state_export, system
from orderflow.operators import codec
from orderflow.operators.enrichment import decode_enriched
from orderflow.plans import upkeep
from orderflow.sinks.batch_table import BatchTable
from orderflow.sources.tables import read_topics
from orderflow.sources.topics import FolderTopic
from orderflow.streaming import hygiene
from orderflow.streaming.enrichment import EnrichmentSettings, start_enrichment
from tests.samples import (
    at,
    multiset,
    bag_of,
    create_dataframe,
    order,
    payment,
    record,
    collect_rows,
    write_tables,
)
from tests.work import measured

UNREPAIRABLE = None
# Synthetic, deliberately malformed payloads mapped to their expected redrive results.
REPAIR_CASES = {
    order().replace("user", "USER").replace("{", '{"note": {"Price": 1}, '): order(),
    order(user='zoë "7"', item="7", quantity="2", price="1.5e1"): order(
        user='zoë "7"', item="7", quantity=2, price=15
    ),
    order(quantity=2.0, price="3"): order(quantity=2.0, price=3),
    order(quantity=10**25, price="3"): order(quantity=10**25, price=3),
    order(quantity=" 2"): UNREPAIRABLE,
    order(quantity="2\n"): UNREPAIRABLE,
    order(quantity="02"): UNREPAIRABLE,
    order(quantity="2.5"): UNREPAIRABLE,
    order(price="NaN"): UNREPAIRABLE,
    order(order_id=7): UNREPAIRABLE,
    order().replace("item", "dish"): UNREPAIRABLE,
    order().replace("{", '{"User": "bob", '): UNREPAIRABLE,
    order().replace('"', "'"): UNREPAIRABLE,
    f"[{order()}]": UNREPAIRABLE,
    None: UNREPAIRABLE,
}


def test_repair_adds_only_missing_records_and_is_idempotent(spark, scenario):
    scenario.send("orders", (order("o1", None, price="NaN"), 0.0015))
    scenario.send("payments", (payment("o1"), 1))
    scenario.catch_up(start_enrichment, scenario.settings(EnrichmentSettings))
    scenario.send("orders", *[(order("o2"), 0)] * 150)
    scenario.send("payments", *[(payment("o1"), 2)] * 2, *[(payment("o2"), 1)] * 150)
    settings = scenario.settings(repair.RepairSettings)
    for _ in range(2):
        repair.repair_enriched_topic(spark, settings)
    published_df = decode_enriched(
        FolderTopic(spark, settings.output_topic).table.read(), ["write_order"]
    )
    assert bag_of(published_df, "write_order", "order_id") == {
        (1, "o1"): 1,
        (2, "o1"): 2,
        (2, "o2"): 22_500,
    }


@pytest.mark.usefixtures("as_if_large")
def test_repartitions_by_order_id_and_assigns_offsets_in_arrival_order(
    spark, awkward_dir
):
    expected, next_offsets = Counter(), Counter()
    for topic, decode in {
        "orders": codec.decode_orders,
        "payments": codec.decode_payments,
    }.items():
        records_df = read_topics(spark, awkward_dir)[topic]
        decoded_rows = collect_rows(
            decode(records_df, codec.POSITION_COLUMNS).dropna(subset="order_id"),
            *codec.POSITION_COLUMNS,
            "order_id",
        )
        order_ids = {
            (partition, offset): order_id.encode()
            for partition, offset, order_id in decoded_rows
        }
        sorted_rows = sorted(
            collect_rows(
                records_df,
                "arrived_at",
                *codec.POSITION_COLUMNS,
                "record_key",
                "record_value",
            )
        )
        for _, partition, offset, key, value in sorted_rows:
            new_key = order_ids.get((partition, offset), key)
            new_partition = (partition if new_key is None else zlib.crc32(new_key)) % 6
            size = None if value is None else len(value)
            expected[
                topic,
                partition,
                offset,
                new_partition,
                next_offsets[topic, new_partition],
                new_key != key,
                size,
            ] += 1
            next_offsets[topic, new_partition] += 1
    assert bag_of(upkeep.topic_repartition_job(spark, awkward_dir)) == expected


def test_repartition_is_idempotent(spark, scenario, tmp_path):
    scenario.send("orders", (f" {order('o1')}", 5))
    new_topics = {
        f"new_{name}_topic": str(tmp_path / "new" / name)
        for name in ("orders", "payments")
    }
    settings = scenario.settings(
        repartition.RepartitionSettings, new_partitions=64, **new_topics
    )
    for _ in range(2):
        repartition.repartition_topics(spark, settings)
    repartitioned_df = settings.new_topics(spark)["orders"].read()
    assert collect_rows(repartitioned_df) == [
        record(
            f" {order('o1')}", 5, offset=0, partition=zlib.crc32(b"o1") % 64, key=b"o1"
        )
    ]


def test_redrive_repairs_only_formatting_errors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_topic=[
            record(payload, offset, offset)
            for offset, payload in enumerate([*REPAIR_CASES, order()])
        ],
        payment_topic=[record(payment("o9", amount="4.10"), topic="payments")],
    )
    *order_rows, payment_row = collect_rows(
        upkeep.dead_letter_redrive(spark, data_dir).orderBy("topic", "record_offset")
    )
    assert (payment_row[0], payment_row[4], payment_row[5], payment_row[7]) == (
        "payments",
        "republished",
        "o9",
        4.1,
    )
    for offset, (row, expected_payload) in enumerate(
        zip(order_rows, REPAIR_CASES.values(), strict=True)
    ):
        assert row[:4] == ("orders", 0, offset, at(offset))
        if expected_payload is UNREPAIRABLE:
            assert row[4:] == ("parked", None, None, None)
        else:
            actual = json.loads(row[6])
            expected = json.loads(expected_payload)
            assert (*row[4:6], actual, row[7]) == (
                "republished",
                "o1",
                expected,
                expected["price"],
            )
            assert type(actual["quantity"]) is type(expected["quantity"])


def test_each_dead_letter_is_redriven_exactly_once_after_crash(
    spark, scenario, tmp_path, monkeypatch
):
    def publish_orders_only(topic, *args, publish=FolderTopic.publish):
        if topic.name == "payments":
            raise OSError("lost the disk")
        publish(topic, *args)

    def ingest_dead_letters(order_id):
        scenario.send(
            "orders",
            (order(order_id, quantity="2"), 0),
            (order(order_id, quantity="0"), 0),
        )
        scenario.catch_up(
            hygiene.start_dead_letters, scenario.settings(hygiene.DeadLetterSettings)
        )

    target_topics = {
        f"{name}_topic": str(tmp_path / "again" / name)
        for name in ("orders", "payments")
    }
    settings = scenario.settings(redrive.RedriveSettings, **target_topics)
    ingest_dead_letters("o1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the disk"):
        patch.setattr(FolderTopic, "publish", publish_orders_only)
        redrive.redrive_dead_letters(spark, settings)
    ingest_dead_letters("o2")
    for _ in range(2):
        redrive.redrive_dead_letters(spark, settings)
    republished_df = codec.decode_orders(
        FolderTopic(spark, settings.orders_topic).read()
    )
    assert bag_of(republished_df, "order_id", "quantity") == multiset(
        ("o1", 2), ("o2", 2)
    )
    parked_rows = bag_of(
        redrive.parked_letters(spark, scenario.output_dir), "record_value", "reason"
    )
    assert parked_rows == multiset(
        *[
            (order(order_id, quantity="0").encode(), "minimum")
            for order_id in ("o1", "o2")
        ]
    )


def test_redrive_reads_only_outcomes_needed_by_each_step(spark, scenario, tmp_path):
    # Synthetic, deliberately malformed test data.
    unrepairable_events = [
        (None, 0),
        ("", 0),
        (order(order_id=None), 0),
        (order(quantity="0"), 0),
    ] * 10
    scenario.send("orders", *unrepairable_events, *[(order(quantity="2"), 0)] * 2)
    scenario.send("payments", (payment("o1", amount="4.10"), 0))
    scenario.catch_up(
        hygiene.start_dead_letters, scenario.settings(hygiene.DeadLetterSettings)
    )
    target_topics = {
        f"{name}_topic": str(tmp_path / "again" / name)
        for name in ("orders", "payments")
    }
    with measured(spark) as redrive_metrics:
        redrive.redrive_dead_letters(
            spark, scenario.settings(redrive.RedriveSettings, **target_topics)
        )
    with measured(spark) as listing_metrics:
        parked_rows = collect_rows(redrive.parked_letters(spark, scenario.output_dir))
    assert [
        FolderTopic(spark, topic).read().count() for topic in target_topics.values()
    ] == [2, 1]
    # Each dead letter is read once for repair; the three valid results are read twice, to publish and to count.
    assert redrive_metrics.rows_read == 43 + 2 * 3
    assert listing_metrics.rows_read == len(parked_rows) == 40


def test_unpartitioned_outcomes_are_still_published_and_listed(spark, scenario):
    # Synthetic, deliberately malformed test data.
    legacy_rows = [
        (*record(order(quantity="2")), None, order(quantity=2), "o1"),
        (*record("{"), "json", None, None),
    ]
    table = BatchTable(
        spark, f"{scenario.output_dir}/redrive_outcomes", redrive._OUTCOME_SCHEMA
    )
    table.append(create_dataframe(spark, redrive._OUTCOME_SCHEMA, legacy_rows))
    hygiene.dead_letter_table(spark, scenario.output_dir).append(table.read(), number=2)
    settings = scenario.settings(redrive.RedriveSettings)
    redrive.redrive_dead_letters(spark, settings)
    assert bag_of(
        codec.decode_orders(FolderTopic(spark, settings.orders_topic).read()),
        "order_id",
    ) == {("o1",): 2}
    assert bag_of(
        redrive.parked_letters(spark, scenario.output_dir), "record_value", "reason"
    ) == {(b"{", "json"): 2}


def test_exported_state_matches_state_restored_on_restart(spark, scenario):
    stream_settings = scenario.settings(
        system.StreamPairSettings, join_bound="10 minutes"
    )
    checkpoints = {
        f"{job}_checkpoint": stream_settings.for_stream(job).checkpoint_dir
        for job in ("metrics", "enrichment")
    }
    scenario.send(
        "orders",
        (order("forgotten"), 0),
        (order("waiting"), 400),
        (order("new", price=2.5), 1_000),
    )
    scenario.send("payments", (payment("old"), 880), (payment("new"), 1_001))
    system.run_streams(spark, stream_settings)
    state_df = state_export.export_state(
        spark, scenario.settings(state_export.StateExportSettings, **checkpoints)
    )
    assert bag_of(state_df) == multiset(
        ("total", "ann", at(960), at(970), 1, 2.5),
        ("order", "waiting", at(400), at(880), None, None),
        ("order", "new", at(1_000), at(880), None, None),
        ("payment", "new", at(1_001), at(880), None, None),
    )
    scenario.send("payments", (payment("waiting"), 990))
    system.run_streams(spark, stream_settings)
    enriched_df = decode_enriched(
        FolderTopic(spark, stream_settings.output_topic).read()
    )
    assert bag_of(enriched_df, "order_id") == multiset(("new",), ("waiting",))
