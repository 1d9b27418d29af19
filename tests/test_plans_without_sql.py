"""Test plans that have no reference SQL, using brute-force or round-trip checks."""

import json
from collections import Counter
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import functions as F

from orderflow.operators import codec
from orderflow.plans import publishing, sql, streams
from orderflow.sources.tables import read_table, read_topics
from orderflow.sources.topics import KafkaTopic
from orderflow.workspace import session_conf
from tests import broker
from tests.comparison import connect
from tests.samples import (
    NOON,
    at,
    bag_of,
    order,
    payment,
    record,
    collect_rows,
    write_tables,
)


def test_republished_orders_round_trip_to_archive_rows(spark, data_dir):
    def reject_non_json_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    records = publishing.encode_keyed_orders(spark, data_dir)
    binary_records = records.withColumn(
        "record_value", F.col("record_value").cast("binary")
    )
    assert bag_of(codec.decode_orders(binary_records)) == bag_of(
        read_table(spark, data_dir, "order_archive")
    )
    for key, value, _, field_names in collect_rows(records):
        fields = json.loads(value, parse_constant=reject_non_json_constant)
        assert (fields["order_id"], ",".join(fields)) == (key, field_names)
        assert None not in fields.values()


def test_health_report_tracks_input_rows_and_watermarks(spark, awkward_dir):
    arrival_counts = {
        name: Counter(
            (time - NOON) // timedelta(minutes=30)
            for (time,) in collect_rows(records, "arrived_at")
        )
        for name, records in read_topics(spark, awkward_dir).items()
    }
    health = streams.stream_health_report(spark, awkward_dir).orderBy("batch_id")
    for stream, batch_sizes in {
        "metrics": arrival_counts["orders"],
        "enrichment": sum(arrival_counts.values(), Counter()),
    }.items():
        stream_health = health.filter(
            (F.col("stream_name") == stream) & (F.col("duration_ms") > 0)
        )
        assert collect_rows(stream_health, "input_rows") == [
            (batch_sizes[slot],) for slot in sorted(batch_sizes)
        ]

    with connect(awkward_dir) as connection:
        expected_watermarks = connection.sql(
            f"SELECT DISTINCT batch_start, epoch_ms(progress - INTERVAL 30 SECOND) "
            f"FROM ({sql.statement('shared/half_hour_batches')}) WHERE progress IS NOT NULL ORDER BY 1"
        ).fetchall()
    watermarks = collect_rows(
        health.filter("stream_name = 'metrics' AND batch_id > 0"),
        F.unix_millis("watermark"),
    )
    assert watermarks == [(watermark,) for _, watermark in expected_watermarks]


def test_job_record_counts_match_for_kafka_and_folder_topics(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        order_topic=[
            record(order("o1"), 0, 10),
            record(None, 0, 12),
            record(order("o2", None), 0, 13),
        ],
        payment_topic=[
            record(payment("o1"), 180, 5),
            record(payment("o2"), 181, 6),
            record(payment("o3"), 61, 9),
        ],
        event_outbox=[
            (1, 1, "order", order("o3"), at(60)),
            (2, 1, "payment", payment("o3", status="lost"), at(60)),
        ],
    )
    expected = dict(
        order_records=4,
        payment_records=3,
        rejected_events=1,
        metric_revisions=2,
        enriched_records=2,
    )
    cloudpickle.register_pickle_by_value(broker)
    spark.dataSource.register(broker.FakeKafkaConnector)
    monkeypatch.setattr(KafkaTopic, "FORMAT", broker.FakeKafkaConnector.name())
    (tmp_path / "brokers").mkdir()

    for transport, conf in {
        "folder": {},
        "kafka": {publishing.BROKERS_SETTING: str(tmp_path / "brokers")},
    }.items():
        with session_conf(spark, conf):
            stage_counts = collect_rows(publishing.live_broker_jobs(spark, data_dir))
        assert stage_counts == [
            (stage, transport, count) for stage, count in expected.items()
        ]
