"""Test the data quality, archiving and monitoring streams across restarts and crashes."""

import random
from collections import Counter

from orderflow.sources.tables import ORDER_SCHEMA
from orderflow.streaming import archive, dashboards, hygiene, leaderboard, sessions
from tests.samples import (
    NAN,
    at,
    multiset,
    bag_of,
    create_dataframe,
    order,
    payment,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


def test_dead_letter_stream_routes_each_record_unchanged_to_exactly_one_output(
    spark, scenario
):
    settings = scenario.settings(hygiene.DeadLetterSettings)
    # These synthetic records are intentionally malformed.
    scenario.send("orders", (order(), 0), (b"\xff\xfe", 1), (None, 2), (payment(), 3))
    scenario.crash_after_catching_up(hygiene.start_dead_letters, settings)
    scenario.send("payments", (payment(), 4), (payment(status="refunded"), 5))
    scenario.catch_up(hygiene.start_dead_letters, settings)

    dead_letters = hygiene.dead_letter_table(spark, scenario.output_dir).read()
    assert bag_of(
        dead_letters, "topic", "record_value", "record_time", "reason"
    ) == multiset(
        ("orders", b"\xff\xfe", at(1), "json"),
        ("orders", None, at(2), "json"),
        ("orders", payment().encode(), at(3), "required"),
        ("payments", payment(status="refunded").encode(), at(5), "enum"),
    )
    for topic, value, seconds in (("orders", order(), 0), ("payments", payment(), 4)):
        valid_df = hygiene.valid_records_topic(spark, scenario.output_dir, topic).read()
        assert collect_rows(valid_df, "record_value", "record_time") == [
            (value.encode(), at(seconds))
        ]


def test_deduplication_state_survives_crash_and_never_expires(spark, scenario):
    settings = scenario.settings(hygiene.DeduplicationSettings)
    scenario.send(
        "orders",
        (order("o1", "second"), 5),
        (order("o1", "first"), 0),
        (order("", "blank"), 0),
    )
    scenario.crash_after_catching_up(hygiene.start_deduplication, settings)
    scenario.send(
        "orders",
        (order("o1", "stale"), -SECONDS_PER_DAY),
        (order("", "again"), 400 * SECONDS_PER_DAY),
        (order("o2", "new"), 9),
    )
    scenario.catch_up(hygiene.start_deduplication, settings)
    deduplicated_df = hygiene.unique_orders_table(spark, scenario.output_dir).read()
    assert bag_of(deduplicated_df, "order_id", "user_name") == multiset(
        ("o1", "first"), ("", "blank"), ("o2", "new")
    )


def test_archiving_is_idempotent_on_replay(spark, scenario, tmp_path, monkeypatch):
    archive_dir = str(tmp_path / "archive")
    archived_row = ("o1", None, "tea", 1, NAN, at(-SECONDS_PER_DAY))
    archive.bootstrap_archive(
        create_dataframe(spark, ORDER_SCHEMA, [archived_row, archived_row]), archive_dir
    )
    exact_duplicate = order("o1", None, price="NaN")
    same_id_only = order("o1", "ann")
    scenario.send(
        "orders",
        (exact_duplicate, -SECONDS_PER_DAY),
        (same_id_only, -SECONDS_PER_DAY),
        (order("o2"), 0),
        (order("o2"), 0),
    )

    for checkpoint, max_broadcast_rows in (("first", 1_000), ("replay", 0)):
        monkeypatch.setattr(archive, "MAX_BROADCAST_ROWS", max_broadcast_rows)
        settings = scenario.settings(
            archive.ArchiveSettings,
            archive_dir=archive_dir,
            checkpoint_dir=str(tmp_path / checkpoint),
        )
        scenario.catch_up(archive.start_archiving, settings)
        assert bag_of(
            archive.read_archive(spark, archive_dir), "order_id", "is_new", "event_date"
        ) == {
            ("o1", False, at(-SECONDS_PER_DAY).date()): 2,
            ("o1", True, at(-SECONDS_PER_DAY).date()): 1,
            ("o2", True, at(0).date()): 1,
        }


def test_late_event_merges_two_sessions(spark, scenario):
    settings = scenario.settings(
        sessions.SessionSettings, session_gap="10 seconds", watermark_delay="1 minute"
    )

    def collect_sessions():
        return bag_of(
            sessions.read_sessions(spark, scenario.output_dir),
            "first_order_at",
            "last_order_at",
            "revenue",
        )

    scenario.send("orders", (order(), 0), (order(), 10), (order(), 20.001))
    scenario.catch_up(sessions.start_sessions, settings)
    assert collect_sessions() == multiset(
        (at(0), at(10), 2), (at(20.001), at(20.001), 1)
    )
    scenario.send("orders", (order(price="NaN"), 15))
    scenario.catch_up(sessions.start_sessions, settings)
    assert collect_sessions() == multiset((at(0), at(20.001), 3))


def test_alert_clears_when_window_failure_rate_drops(spark, scenario):
    settings = scenario.settings(
        dashboards.FailureRateSettings, window_slide="5 minutes"
    )
    scenario.send(
        "payments",
        *[(payment(status="failed"), 0)] * 3,
        *[(payment(status=None), 1)] * 7,
    )
    scenario.catch_up(dashboards.start_failure_rates, settings)
    assert collect_rows(dashboards.failure_alerts(spark, scenario.output_dir)) == [
        (at(0), at(300), 10, 3, 0.3)
    ]
    scenario.send("payments", *[(payment(), 2)] * 5)
    scenario.catch_up(dashboards.start_failure_rates, settings)
    assert dashboards.failure_alerts(spark, scenario.output_dir).isEmpty()


def test_leaderboard_stays_exact_when_top_users_drop_below_reserve_ranks(
    spark, scenario
):
    settings = scenario.settings(
        leaderboard.LiveLeaderboardSettings, places=3, reserve_places=1
    )
    rng = random.Random(3)
    revenue = Counter()
    expected = Counter()
    previous_ranks = {}
    for batch_index in range(5):
        spend_by_user = {
            user: rng.randint(1, 3)
            for user in rng.sample("abcdefghij", 10 if batch_index == 0 else 2)
        }
        if batch_index % 2:
            spend_by_user |= dict.fromkeys(previous_ranks, -20)
        scenario.send(
            "orders",
            *[
                (order(user=user, price=price), 10 * batch_index)
                for user, price in spend_by_user.items()
            ],
        )
        run_stream = (
            scenario.crash_after_catching_up if batch_index == 2 else scenario.catch_up
        )
        run_stream(leaderboard.start_live_leaderboard, settings)

        revenue.update(spend_by_user)
        top_users = sorted(revenue, key=lambda user: (-revenue[user], user))[:3]
        for rank, user in enumerate(top_users, 1):
            expected[
                at(10 * batch_index),
                rank,
                user,
                revenue[user],
                previous_ranks.get(user),
            ] += 1
        previous_ranks = {user: rank for rank, user in enumerate(top_users, 1)}

    snapshots = leaderboard.published_lists(spark, scenario.output_dir)
    assert (
        bag_of(
            snapshots, "batch_start", "place", "user_name", "revenue", "previous_place"
        )
        == expected
    )
