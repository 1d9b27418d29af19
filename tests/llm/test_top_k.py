import random
from collections import Counter

import pyarrow as pa
import pytest

from orderflow.llm.top_k import search_top_k
from orderflow.llm.vectors import to_integers
from tests.llm.corpus import make_vectors
from tests.samples import INFINITY, NAN, multiset, bag_of, collect_rows


def table(spark, rows):
    return make_vectors(spark, rows, "vector", pa.int64())


def brute_force_top_k(queries, rows, k, exclude_self=True):
    results = Counter()
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id or not exclude_self
        ]
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("slices", "block_size", "spread"), [(1, 500, 99), (2, 40, 99), (3, 16, 1)]
)
def test_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, slices, block_size, spread
):
    rng = random.Random(slices)
    vectors = [
        [rng.randint(-spread, spread) for _ in range(6)] + [3 * spread]
        for _ in range(100)
    ]
    vectors += [vectors[0]] * 50 + [[0] * 7, [], [spread]]
    rows = list(zip(rng.sample(range(-20, 900), len(vectors)), vectors))
    queries = [
        *rows[::5],
        *rows[-2:],
        (1_000, [0, 0, 0, 0, 0, 0, -1]),
        (1_001, [1] * 9),
    ]
    result = search_top_k(
        table(spark, queries),
        table(spark, rows),
        5,
        slices=slices,
        block_size=block_size,
    )
    assert bag_of(result) == brute_force_top_k(queries, rows, 5)


@pytest.mark.parametrize("exclude_self", [True, False])
def test_ignores_invalid_and_duplicate_rows_and_returns_all_when_fewer_than_k(
    spark, exclude_self
):
    valid_rows = [(1, [1, 2]), (2, [-3, 1]), (3, [2**26, 1])]
    ignored_rows = [
        (None, [9, 9]),
        (4, None),
        (5, [9, None]),
        (6, [2**62, 0]),
        (1, [1, 2]),
        (2, [-4, 0]),
    ]
    df = table(spark, valid_rows + ignored_rows)
    assert bag_of(search_top_k(df, df, 5, exclude_self)) == brute_force_top_k(
        valid_rows, valid_rows, 5, exclude_self
    )


@pytest.mark.parametrize(
    ("queries", "rows"),
    [([], [(1, [1])]), ([(1, [1])], [])],
    ids=["no queries", "no rows"],
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, rows):
    assert search_top_k(table(spark, queries), table(spark, rows), 5).isEmpty()


def test_components_are_rounded_down_and_invalid_vectors_become_null(spark):
    rows = enumerate([[0.999, -0.001, 0.0], None, [1.0, None], [NAN], [-INFINITY], []])
    converted = make_vectors(spark, rows, "embedding", pa.float32()).select(
        "vec_id", to_integers("embedding", 256)
    )
    assert Counter(collect_rows(converted)) == multiset(
        (0, (255, -1, 0)), (1, None), (2, None), (3, None), (4, None), (5, ())
    )
