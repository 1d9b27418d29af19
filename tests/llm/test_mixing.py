import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderflow.llm.mixing import (
    run_flight_phase,
    mix_documents,
    plan_mixture,
    source_targets,
)
from orderflow.llm.plans import source_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_task_failures,
    split_words,
)
from tests.samples import bag_of, create_dataframe, collect_rows

WEIGHTS = {"busy": 3.0, "middling": 2.0, "scarce": 3.0, None: 1.0, "wordless": 1.0}


def weights(spark, weight_by_source):
    return create_dataframe(
        spark, "source string, weight double", weight_by_source.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["busy"] * 600
        + ["middling"] * 100
        + ["scarce"] * 4
        + [None] * 60
        + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(1_000 + i, text, "middling") for i, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases = [(2_000, "word " * 20_000, "busy"), (2_001, None, "wordless")]
    edge_cases += [(None, "no id", "busy"), (0, "same id", "busy")]
    return rows + edge_cases + rows[:3]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mixture(
        make_documents(spark, rows), weights(spark, WEIGHTS), piece_size=16
    )


def test_plan_covers_every_row_and_meets_source_targets(rows, plan):
    expected_sizes = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    assert bag_of(plan, "doc_id", "source", "size") == expected_sizes
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows)
    )
    for group in rows_by_source.values():
        sampling_rate = (
            group[0].target / group[0].source_size if group[0].source_size else 1
        )
        assert group[0].source_size == sum(row.size for row in group)
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.taken == row.size * row.copies
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert abs(sum(row.copies for row in group) - sampling_rate * len(group)) < 3
    for source, copies in {"scarce": 3, "unwanted": 0, "wordless": 1}.items():
        assert {row.copies for row in rows_by_source[source]} == {copies}


@pytest.mark.usefixtures("as_if_large")
def test_mixture_matches_plan_regardless_of_order_partitioning_or_task_failures(
    spark, rows, plan
):
    docs = with_task_failures(make_documents(spark, rows[::-1], partitions=2))
    mixed = mix_documents(docs, weights(spark, WEIGHTS), piece_size=16)
    assert mixed.dtypes == docs.dtypes
    sampled = Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_rows(mixed, "doc_id", "text")
    )
    assert sampled == Counter(
        (row.doc_id, row.size) for row in plan.collect() for _ in range(row.copies)
    )


@pytest.mark.parametrize(
    ("total_share", "expected"),
    [
        (1.0, {"a": 30, "b": 300, "c": 670, "d": 0}),
        (0.06, {"a": 20, "b": 20, "c": 20, "d": 0}),
        (9.0, {"c": 2_400}),
    ],
)
def test_excess_from_capped_sources_is_redistributed(spark, total_share, expected):
    sources = create_dataframe(
        spark,
        "source string, source_size bigint",
        {"a": 10, "b": 100, "c": 800, "d": 90}.items(),
    )
    equal_weights = weights(spark, dict.fromkeys("abc", 1.0))
    targets = dict(
        collect_rows(
            source_targets(sources, equal_weights, total_share, 3), "source", "target"
        )
    )
    assert {source: targets[source] for source in expected} == pytest.approx(expected)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(2)
    balancing_vars = [
        (1, 90),
        (2, 60),
        (1, 20),
        (1, 20),
        (1, 20),
        (1, 7),
        (3, 3),
        (1, 0),
        (1, 0),
        (1, 0),
    ]
    inclusion_probs = [0.3, 0.5, 0.9, 0.1, 1.0, 0.7, 0.2, 0.4, 0.0, 0.6]
    row_counts, word_counts = np.array(balancing_vars, float).T
    outcomes = np.array(
        [
            run_flight_phase(
                np.array(inclusion_probs),
                row_counts,
                word_counts,
                rng.random(len(inclusion_probs)),
            )
            for _ in range(3_000)
        ]
    )
    assert (~np.isin(outcomes, (0, 1))).sum(axis=1).max() <= 2
    assert np.allclose(
        outcomes @ balancing_vars, np.array(inclusion_probs) @ balancing_vars
    )
    assert np.mean(outcomes, axis=0) == pytest.approx(inclusion_probs, abs=0.03)


def test_source_weights_cycle_in_sort_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in ("b", None, "🥟", "B", "～", "", "b")]
    )
    assert dict(collect_rows(source_weights(docs))) == {
        "": 1,
        "B": 2,
        "b": 3,
        "～": 1,
        "🥟": 2,
        None: 3,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert plan_mixture(docs, source_weights(docs)).isEmpty()
