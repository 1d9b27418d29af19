"""Test skew-handling operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.operators import enrichment, ordered, ranking, skew
from orderflow.operators.components import connected_components
from orderflow.operators.interval_join import (
    grid_interval_join,
    interval_join,
    prune_redundant_events,
)
from orderflow.operators.range_counts import count_following
from tests.samples import at, bag_of, create_dataframe, collect_rows

BOUND = timedelta(seconds=10)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def generate_events(seed, count=240):
    """Generate (key, id, time) rows with one hot key, null keys, and timestamps at or near multiples of BOUND."""
    rng = random.Random(seed)
    keys = ["busy"] * 20 + [None] * 6 + [f"k{index}" for index in range(30)]
    return [
        (
            rng.choice(keys),
            event_id,
            at(10 * rng.randint(-9, 9) + rng.choice([0, 0, 0.000001, -0.000001, 4])),
        )
        for event_id in range(count)
    ]


def matches_interval_join(left, right, bound=BOUND):
    return (
        left[0] is not None
        and left[0] == right[0]
        and left[2] <= right[2] <= left[2] + bound
    )


def sides(spark, left, right):
    return (
        create_dataframe(
            spark, "key string, left_id bigint, left_time timestamp", left
        ),
        create_dataframe(
            spark, "key string, right_id bigint, right_time timestamp", right
        ),
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join(spark, how):
    left = generate_events(1)
    right = generate_events(2)
    expected = Counter()
    for left_row in left:
        matched_ids = [
            right_row[1]
            for right_row in right
            if matches_interval_join(left_row, right_row)
        ]
        expected.update(
            (left_row[1], right_id)
            for right_id in matched_ids or ([None] if how == "left" else [])
        )
    joined = interval_join(
        *sides(spark, left, right),
        ["key"],
        "left_time",
        "right_time",
        "10 seconds",
        how,
    )
    assert bag_of(joined, "left_id", "right_id") == expected


@pytest.mark.parametrize("pieces", [1, 2, 3, 7])
def test_grid_salting_preserves_join_pairs_and_unpaid_orders(spark, pieces):
    left = generate_events(1)
    right = generate_events(2, count=60)
    left_df, right_df = sides(spark, left, right)
    joined = grid_interval_join(
        left_df, right_df, ["key"], "left_time", "right_time", "10 seconds", pieces
    )
    pairs = [
        (left_row[1], right_row[1])
        for left_row in left
        for right_row in right
        if matches_interval_join(left_row, right_row)
    ]
    assert bag_of(joined, "left_id", "right_id") == Counter(pairs)

    orders, payments = (
        df.toDF("order_id", df.columns[1], "event_time")
        for df in (left_df.dropna(), right_df)
    )
    unpaid_per_salt = enrichment.find_unpaid_orders_per_salt(
        orders, payments, "10 seconds", pieces=pieces
    )
    unpaid = [
        (left_row[1],)
        for left_row in left
        if left_row[0]
        and not any(matches_interval_join(left_row, right_row) for right_row in right)
    ]
    assert bag_of(
        enrichment.filter_unpaid_across_salts(unpaid_per_salt, pieces), "left_id"
    ) == Counter(unpaid)


@pytest.mark.parametrize(("keys", "how"), [([], "inner"), (["key"], "full")])
def test_interval_join_rejects_empty_keys_and_unsupported_join_type(spark, keys, how):
    with pytest.raises(ValueError, match="an interval join"):
        interval_join(
            *sides(spark, [], []), keys, "left_time", "right_time", "10 seconds", how
        )


def test_pruning_redundant_events_preserves_distinct_matches(spark):
    left, right = (
        [
            (key, event_id % 2, time)
            for key, event_id, time in generate_events(seed, 900)
        ]
        for seed in (3, 4)
    )
    pruned_left, pruned_right = (
        prune_redundant_events(df, df.columns[-1], "10 seconds")
        for df in sides(spark, left, right)
    )
    joined = interval_join(
        pruned_left, pruned_right, ["key"], "left_time", "right_time", "10 seconds"
    )
    assert pruned_left.count() < len(set(left))
    assert set(collect_rows(joined, "key", "left_id", "right_id")) == {
        (left_row[0], left_row[1], right_row[1])
        for left_row in left
        for right_row in right
        if matches_interval_join(left_row, right_row)
    }


@pytest.mark.usefixtures("either_size")
def test_count_following_matches_brute_force(spark):
    anchors = generate_events(5)
    events = generate_events(6)
    bounds = [0, 10, 60]
    schema = "key string, id bigint, time timestamp"
    counts_df = count_following(
        create_dataframe(spark, schema, anchors),
        create_dataframe(spark, schema, events),
        "key",
        "time",
        bounds,
    )
    actual = Counter()
    for key, time, anchor_count, counts in collect_rows(counts_df):
        actual[key, time, counts] += anchor_count

    def count_matches_per_bound(anchor):
        return tuple(
            sum(
                matches_interval_join(anchor, event, timedelta(seconds=bound))
                for event in events
            )
            for bound in bounds
        )

    assert actual == Counter(
        (anchor[0], anchor[2], count_matches_per_bound(anchor)) for anchor in anchors
    )


@pytest.mark.usefixtures("either_size")
def test_window_functions_match_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (key, event_id, rng.choice([None, *range(-5, 50)]))
        for key, event_id, _ in generate_events(7)
    ]
    groups = defaultdict(list)
    for key, event_id, value in rows:
        groups[key].append((event_id, value))
    expected = Counter()
    for group_rows in groups.values():
        values = [value for _, value in group_rows]
        group_min = min((value for value in values if value is not None), default=None)
        for index, (event_id, _) in enumerate(group_rows):
            frame_values = [value for value in values[: index + 1] if value is not None]
            previous_row = (values[index - 1],) if index else None
            expected[
                event_id,
                index + 1,
                sum(frame_values),
                max(frame_values, default=None),
                group_min,
                previous_row,
            ] += 1

    value = F.col("value")
    window_functions = {
        "number": ordered.row_number(),
        "total": ordered.running_sum(F.coalesce(value, F.lit(0))),
        "peak": ordered.running_max(value),
        "least": ordered.group_min(value),
        "before": ordered.previous_row("value"),
    }
    result_df = ordered.apply_window_functions(
        create_dataframe(spark, "key string, id bigint, value bigint", rows),
        ["key"],
        ["id"],
        window_functions,
    )
    assert bag_of(result_df, "id", *window_functions) == expected


@pytest.mark.usefixtures("as_if_large")
def test_rank_globally_assigns_consecutive_ranks_to_duplicates(spark):
    ranked = ranking.rank_globally(
        spark.range(0, 300, 1, 6).select((F.col("id") % 3).alias("score")),
        [F.desc("score")],
    )
    assert sorted(collect_rows(ranked, "place", "score")) == [
        (index + 1, 2 - index // 100) for index in range(300)
    ]


def test_latest_and_top_rows_per_key(spark):
    df = create_dataframe(
        spark,
        "key string, id bigint, note string",
        [("a", 2, None), ("a", 1, "old"), (None, 5, "only")],
    )
    latest = ranking.latest_per_key(df, ["key"], ["id"], copies=F.count("*"))
    assert set(collect_rows(latest)) == {("a", 2, None, 2), (None, 5, "only", 1)}
    assert set(collect_rows(ranking.top_n_per_key(df, ["key"], ["id"], 1))) == {
        ("a", 1, "old", 1),
        (None, 5, "only", 1),
    }


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    facts = create_dataframe(
        spark, "key string, id bigint, time timestamp", generate_events(8) * 2
    )
    lookup = create_dataframe(
        spark,
        "key string, detail bigint",
        [("busy", 1), ("k1", 2), (None, 3), ("unused", 4)],
    )
    assert bag_of(skew.salted_lookup_join(facts, lookup, ["key"], how)) == bag_of(
        facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_duplicate_rows_of_hot_key(spark):
    facts = spark.range(0, 30_000, 1, 60).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    skew_stats = skew.measure_skew(facts, ["key"])
    salted, _ = skew.salt_join_keys(
        facts, facts.distinct(), ["key"], skew_stats, "piece"
    )
    assert (skew_stats.rows, len(skew_stats.hot_buckets)) == (30_000, 1)
    assert max(bag_of(salted).values()) < 30_000 / 8


def test_highly_compressible_duplicates_are_split_across_blocks(spark):
    blocks = ordered.partition_sorted_blocks(
        spark.range(0, 40_000, 1, 40).select(F.lit("busy").alias("key")), ["key"], 4
    )
    assert max(bag_of(blocks, "_block").values()) < 40_000 / 3


def test_small_tables_have_no_hot_keys(spark):
    assert not skew.measure_skew(
        spark.range(1_000).select(F.lit(1).alias("key")), ["key"]
    ).is_skewed


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(1_000, node) for node in range(1_001, 1_200)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    edges = create_dataframe(
        spark, "node bigint, neighbour bigint", [*chain, *star, *cycle, (3_000, 3_000)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_rows(connected_components(edges))):
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(nodes_by_component.values()) == [
        [*range(121)],
        [*range(1_000, 1_200)],
        [2_000, 2_001, 2_002],
        [3_000],
    ]
