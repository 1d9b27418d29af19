"""Test models against brute-force reference implementations or on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.models import (
    anomalies,
    baskets,
    demand,
    payment_failure,
    recommendations,
    segments,
)
from orderflow.models.parameters import load_parameters
from orderflow.plans import learning
from orderflow.sources.tables import (
    ORDER_SCHEMA,
    PAYMENT_SCHEMA,
    read_archives,
    read_table,
)
from tests.samples import NAN, at, bag_of, create_dataframe, collect_rows

CUTOFF = datetime.fromisoformat(learning.DEFAULT_CUTOFF).replace(tzinfo=timezone.utc)


def read_purchases(spark, data_dir):
    return collect_rows(
        read_table(spark, data_dir, "order_archive"), "user_name", "item", "event_time"
    )


def read_menu_items(spark, data_dir):
    return sorted(
        item
        for (item,) in collect_rows(read_table(spark, data_dir, "menu_prices"), "item")
    )


def split_user_items_at_cutoff(spark, data_dir):
    """Return the menu items each user ordered before the cutoff, and those ordered at or after it."""
    menu = set(read_menu_items(spark, data_dir))
    before = defaultdict(set)
    after = defaultdict(set)
    for user, item, time in read_purchases(spark, data_dir):
        if user is not None and item in menu:
            (before if time < CUTOFF else after)[user].add(item)
    return before, after


def test_frequent_item_sets_match_apriori_reference(spark, data_dir):
    baskets_by_item = defaultdict(set)
    for user, item, time in read_purchases(spark, data_dir):
        if user is not None and item is not None:
            baskets_by_item[item].add((user, time.date()))
    total_baskets = len(set().union(*baskets_by_item.values()))
    expected, level = {}, {
        (item,): basket_keys for item, basket_keys in baskets_by_item.items()
    }
    while level:
        candidates = {
            (*items, item): level[items] & baskets_by_item[item]
            for items in level
            for item in baskets_by_item
            if item > items[-1]
        }
        level = {
            items: basket_keys
            for items, basket_keys in candidates.items()
            if len(basket_keys) >= max(5, total_baskets / 400)
        }
        for items, basket_keys in level.items():
            lift = (
                len(basket_keys)
                / total_baskets
                / math.prod(
                    len(baskets_by_item[item]) / total_baskets for item in items
                )
            )
            expected[" | ".join(items)] = [
                len(items),
                len(basket_keys),
                pytest.approx(lift),
            ]
    assert expected
    assert {
        name: metrics
        for name, *metrics in collect_rows(learning.frequent_item_sets(spark, data_dir))
    } == expected


def test_frequent_item_sets_ignore_duplicate_orders(spark, awkward_dir):
    assert baskets.frequent_item_sets(
        create_dataframe(spark, ORDER_SCHEMA, [("o", "ann", "tea", 1, 1.0, at(0))] * 5)
    ).isEmpty()
    orders = read_table(spark, awkward_dir, "order_archive")
    baseline, with_duplicates = (
        bag_of(
            baskets.frequent_item_sets(df),
            "item_set",
            "basket_count",
            F.round("lift", 9),
        )
        for df in (orders, orders.union(orders))
    )
    assert baseline and baseline == with_duplicates


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    users = learning.user_segments(spark, sample_dir).toPandas()
    points = np.log1p(users[list(segments.FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = users["segment_id"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_user_features_skip_invalid_values_and_saved_model_assigns_new_users(
    spark, tmp_path
):
    rows = [
        ("a", 2.0, 0),
        ("a", NAN, 0),
        ("a", -5.0, 1),
        ("b", None, 0),
        (None, 1.0, 4),
    ]
    orders = [
        ("o", user, "tea", 3, price, at(day * 86_400)) for user, price, day in rows
    ]
    users = segments.user_features(create_dataframe(spark, ORDER_SCHEMA, orders))
    assert set(collect_rows(users)) == {("a", 3, 6.0, 3), ("b", 1, 0.0, 4)}
    segments.SegmentModel.fit(users).save(spark, str(tmp_path))
    new_users = create_dataframe(
        spark,
        "order_count bigint, spend double, idle_days int",
        [(1, 0.5, 9), (8, 50.0, 0)],
    )
    assert collect_rows(
        segments.SegmentModel.load(spark, str(tmp_path)).assign(new_users), "segment_id"
    ) == [(0,), (1,)]


def test_payment_failure_model_auc_and_calibration_on_holdout_week(spark, sample_dir):
    scored = learning.payment_failure_model(spark, sample_dir).toPandas()
    failed = scored["did_fail"]
    ranks = scored["failure_probability"].rank()
    roc_auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert len(scored) >= 500
    assert roc_auc >= 0.6
    assert abs(scored["failure_probability"].mean() - failed.mean()) <= 0.04


def test_backtest_scores_holdout_orders_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    def add_split_suffix_to_ids(df):
        return df.withColumn(
            "order_id",
            F.concat("order_id", (F.col("event_time") < CUTOFF).cast("string")),
        )

    orders, payments = map(add_split_suffix_to_ids, read_archives(spark, awkward_dir))
    first_payments = {}
    for order_id, time, status in collect_rows(
        payments, "order_id", "event_time", "status"
    ):
        if status in ("success", "failed", "pending"):
            first_payments[order_id] = min(
                (time, status), first_payments.get(order_id, (time, status))
            )
    holdout_ids = {
        order_id
        for order_id, time in collect_rows(orders, "order_id", "event_time")
        if time >= CUTOFF
    }

    scored = collect_rows(
        payment_failure.backtest(orders, payments, CUTOFF, str(tmp_path / "all"))
    )
    assert {order_id: did_fail for order_id, did_fail, _ in scored} == {
        order_id: first_payments[order_id][1] == "failed"
        for order_id in holdout_ids & set(first_payments)
    }
    is_before_cutoff = F.col("event_time") < CUTOFF
    payment_failure.train(
        orders.where(is_before_cutoff),
        payments.where(is_before_cutoff),
        str(tmp_path / "blind"),
    )
    expected_scores = dict(
        collect_rows(payment_failure.score(orders, str(tmp_path / "blind")))
    )
    assert scored and all(
        0 < risk < 1 and risk == pytest.approx(expected_scores[order_id])
        for order_id, _, risk in scored
    )


@pytest.mark.parametrize("usual_price", [10.0, 10_000.0])
def test_order_value_cap_is_learned_and_saved(spark, tmp_path, usual_price):
    prices = [usual_price] * 200 + [1e12]
    orders = create_dataframe(
        spark,
        ORDER_SCHEMA,
        [(f"o{n}", "ann", "tea", 1, price, at(0)) for n, price in enumerate(prices)],
    )
    payments = create_dataframe(
        spark,
        PAYMENT_SCHEMA,
        [("p", f"o{n}", 1.0, "success", at(1)) for n in range(len(prices))],
    )
    payment_failure.train(orders, payments, str(tmp_path / "model"))
    cap = math.expm1(load_parameters(spark, str(tmp_path / "model"))["max_log_value"])
    assert usual_price <= cap < 1.2 * usual_price


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    order_counts = Counter(
        (item, time.date()) for _, item, time in read_purchases(spark, sample_dir)
    )
    rows = collect_rows(learning.item_demand_forecast(spark, sample_dir))
    forecast_dates = [CUTOFF.date() + timedelta(days) for days in range(7)]
    assert sorted(row[:4] for row in rows) == [
        (item, day, order_counts[item, day], order_counts[item, day - timedelta(7)])
        for item in read_menu_items(spark, sample_dir)
        for day in forecast_dates
    ]
    actual, baseline, forecast = np.array([row[2:] for row in rows], float).T
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_ignores_holdout_orders(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "order_archive")
    menu = read_table(spark, awkward_dir, "menu_prices")

    def collect_forecasts(orders_df):
        forecast_df = demand.forecast_week(
            orders_df, menu, date.fromisoformat(learning.DEFAULT_CUTOFF)
        )
        return bag_of(forecast_df, "item", "order_date", F.round("forecast_orders", 9))

    assert collect_forecasts(orders) == collect_forecasts(
        orders.where(F.col("event_time") < CUTOFF)
    )


def test_forecast_extrapolates_trend_and_weekly_seasonality():
    weekday_weights = [1, 1, 1, 1, 2, 3, 1]
    history = {day: (20 + day // 7) * weekday_weights[day % 7] for day in range(-28, 0)}
    assert demand.forecast_daily_totals(history) == pytest.approx(
        [20 * weight for weight in weekday_weights]
    )
    assert demand.forecast_daily_totals({}) == [0] * 7


@pytest.mark.parametrize("days", [3, 10, 25])
def test_forecast_uses_oldest_day_of_partial_week(days):
    constant_history = dict.fromkeys(range(-days, 0), 10)
    assert demand.forecast_daily_totals(constant_history) == pytest.approx([10] * 7)
    perturbed_forecast = demand.forecast_daily_totals(constant_history | {-days: 20})
    assert perturbed_forecast[-days % 7] > perturbed_forecast[(1 - days) % 7]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_items, holdout_items = split_user_items_at_cutoff(spark, sample_dir)
    recommended = defaultdict(set)
    for user, _, item in collect_rows(learning.item_recommendations(spark, sample_dir)):
        recommended[user].add(item)
    assert {
        user: len(items - train_items[user]) for user, items in recommended.items()
    } == dict.fromkeys(train_items, 5)

    buyer_counts = Counter(item for items in train_items.values() for item in items)
    by_popularity = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        user: set([item for item in by_popularity if item not in items][:5])
        for user, items in train_items.items()
    }
    hits, baseline_hits = (
        sum(bool(predicted[user] & holdout_items[user]) for user in train_items)
        for predicted in (recommended, baseline)
    )
    assert hits > baseline_hits


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_weights", [1_000, 8], ids=["broadcast", "shuffled"])
def test_recommendations_match_random_walk_reference(spark, awkward_dir, max_weights):
    train_items, _ = split_user_items_at_cutoff(spark, awkward_dir)

    def compute_transition_probability(source, target):
        buyer_item_sets = [items for items in train_items.values() if source in items]
        return sum(
            1 / len(items) for items in buyer_item_sets if target in items
        ) / len(buyer_item_sets)

    expected = Counter()
    for user, items in train_items.items():
        candidates = [
            item for item in read_menu_items(spark, awkward_dir) if item not in items
        ]
        scores = {
            target: round(
                sum(compute_transition_probability(source, target) for source in items),
                9,
            )
            for target in candidates
        }
        top_items = sorted(candidates, key=scores.get, reverse=True)[:2]
        expected.update((user, rank, item) for rank, item in enumerate(top_items, 1))
    orders = read_table(spark, awkward_dir, "order_archive").where(
        F.col("event_time") < CUTOFF
    )
    menu = read_table(spark, awkward_dir, "menu_prices")
    assert bag_of(recommendations.recommend(orders, menu, 2, max_weights)) == expected


def test_anomaly_scores_use_per_user_baselines(spark):
    normal_rows = [
        (f"{user}{n}", user, price + n % 3)
        for user, price in (("ann", 5.0), ("firm", 900.0))
        for n in range(300)
    ]
    all_rows = [
        *normal_rows,
        ("splurge", "ann", 900.0),
        ("stuck", "firm", 900.0),
        ("unpriced", None, NAN),
    ]
    orders = [
        (order_id, user, "tea", 1, price, at(0)) for order_id, user, price in all_rows
    ]
    payments = [
        ("p", order_id, price, "success", at(5)) for order_id, _, price in all_rows
    ]
    payments += [
        (f"retry{attempt}", "stuck", 900.0, "failed", at(6)) for attempt in range(50)
    ]
    scored = anomalies.score_orders(
        create_dataframe(spark, ORDER_SCHEMA, orders),
        create_dataframe(spark, PAYMENT_SCHEMA, payments),
    )
    ranking = collect_rows(
        scored.orderBy("place"), "order_id", "main_signal", "anomaly_score"
    )
    assert len(ranking) == len(all_rows)
    assert {row[:2] for row in ranking[:2]} == {
        ("splurge", "order_value"),
        ("stuck", "payment_attempts"),
    }
    assert all(score < 1 for _, _, score in ranking[2:])


def test_every_order_id_has_finite_anomaly_score_and_rank(spark, data_dir):
    order_ids = {
        order_id
        for (order_id,) in collect_rows(
            read_table(spark, data_dir, "order_archive"), "order_id"
        )
    }
    ranking = sorted(
        collect_rows(
            learning.order_anomaly_scores(spark, data_dir),
            "place",
            "anomaly_score",
            "order_id",
        )
    )
    ranks, scores, ranked_ids = zip(*ranking)
    assert (ranks, set(ranked_ids)) == (tuple(range(1, len(order_ids) + 1)), order_ids)
    assert list(scores) == sorted(scores, reverse=True)
    assert 0 <= scores[-1] < scores[0] < math.inf
