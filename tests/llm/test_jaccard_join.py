import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from orderflow.llm import jaccard_join
from orderflow.llm.jaccard_join import (
    PER_SET_LOAD,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    random_text,
    with_task_failures,
    split_words,
)
from tests.samples import multiset, bag_of, collect_rows

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def reference_components(rows, threshold="0.8", shingle_size=5):
    tokenized = [tuple(split_words(text)) for _, text in rows]
    sets = [
        {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    ids = [doc_id for doc_id, _ in rows]
    min_similarity = Fraction(threshold)

    def is_linked(a, b):
        overlap = len(sets[a] & sets[b])
        return (
            overlap
            and None not in (ids[a], ids[b])
            and overlap >= min_similarity * len(sets[a] | sets[b])
        )

    return Counter(
        (doc_id, len(shingles), *result)
        for doc_id, shingles, result in zip(
            ids, sets, brute_force_components(ids, is_linked)
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_words = random_text(rng, 900).split()
    common_text = random_text(rng, 120)
    footer = random_text(rng, 30)
    long_text = random_text(rng, 20_000)
    texts = [
        # A chain where only close neighbours match, which pivots can split, and a dense cluster, which they cannot.
        *[" ".join(base_words[start : start + 70]) for start in range(0, 500, 4)],
        *[apply_random_edits(rng, common_text, rng.randrange(4)) for _ in range(50)],
        *[f"{random_text(rng, rng.randrange(12))} {footer}" for _ in range(20)],
        # A Jaccard similarity of 8/10 shingles is exactly at the threshold; 7/9 is just below it.
        *[
            " ".join(base_words[start : start + length])
            for start, length in ((700, 14), (700, 12), (800, 13), (800, 11))
        ],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            "one two three",
            " ONE\ttwo\nthree ",
            "one two three four",
            "Ä b",
            "ä b",
            "la " * 9,
            "la " * 90,
        ],
        *[long_text, apply_random_edits(rng, long_text, 200), long_text[:60_000]],
    ]
    ids = rng.sample(range(-50, 5_000), len(texts))
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (None, common_text),
        (None, common_text),
    ]


def test_clusters_match_brute_force_despite_task_failures(spark, rows):
    assert bag_of(
        cluster_by_jaccard(with_task_failures(make_documents(spark, rows))), *COLUMNS
    ) == reference_components(rows)


@pytest.mark.usefixtures("as_if_large")
def test_oversized_regions_are_split_by_pivots_or_tiled(spark, rows, monkeypatch):
    final_regions = []

    def spy_into_tiles(members, pieces, route=None, into_tiles=jaccard_join.into_tiles):
        final_regions.extend(collect_rows(members.select("region", pieces).distinct()))
        return into_tiles(members, pieces, route)

    monkeypatch.setattr(jaccard_join, "into_tiles", spy_into_tiles)
    assert bag_of(
        cluster_by_jaccard(make_documents(spark, rows), task_load=20 * PER_SET_LOAD),
        *COLUMNS,
    ) == reference_components(rows)
    assert sum("/" in region for region, _ in final_regions) > 4
    assert any(num_pieces > 1 for _, num_pieces in final_regions)


def test_long_document_chain_avoids_all_pairs_comparison(spark, monkeypatch):
    tiled_dfs = []

    def spy_tiles(*args, original=jaccard_join._tiles):
        tiled_dfs.append(original(*args))
        return tiled_dfs[0]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    rng = random.Random(6)
    base_words = random_text(rng, 7_600).split()
    ids = rng.sample(range(10_000), 2_500)
    rows = [
        (doc_id, " ".join(base_words[3 * i : 3 * i + 40]))
        for i, doc_id in enumerate(ids)
    ]
    # Each document shares 33 of 39 shingles with the next, and only 30 of 42 with the one after.
    expected = Counter(
        (doc_id, 36, 1 if doc_id in (ids[0], ids[-1]) else 2, min(ids))
        for doc_id in ids
    )
    assert (
        bag_of(
            cluster_by_jaccard(
                make_documents(spark, rows), task_load=50 * PER_SET_LOAD
            ),
            *COLUMNS,
        )
        == expected
    )
    # Pivot partitioning leaves one region of over 50 pieces, but each document is replicated to only a few.
    assert collect_rows(tiled_dfs[0].select("load").distinct()) == [
        (len(rows) * (36 + PER_SET_LOAD),)
    ]
    assert tiled_dfs[0].count() < 5 * len(rows)


@pytest.mark.parametrize("cells", [1, 200, 10**6])
def test_intersections_are_independent_of_matrix_size(cells, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", cells)
    rng = random.Random(7)
    sets = [
        set(rng.sample(range(start, start + 40), rng.randint(1, 30)))
        for start in rng.choices(range(99), k=25)
    ]
    overlaps = jaccard_join._intersections(
        [np.array(sorted(shingles), np.uint64) for shingles in sets]
    )
    assert overlaps.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_threshold_and_shingle_size_are_configurable(spark):
    rng = random.Random(3)
    rows = [(doc_id, random_text(rng, rng.randrange(9), 4)) for doc_id in range(120)]
    assert bag_of(
        cluster_by_jaccard(make_documents(spark, rows), 0.6, 2), *COLUMNS
    ) == reference_components(rows, "0.6", 2)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)]
)
def test_recursive_join_finds_each_pair_once_and_prunes_comparisons(
    threshold, monkeypatch
):
    comparison_counts = []

    def spy_intersections(sets, original=jaccard_join._intersections):
        comparison_counts.append(len(sets) ** 2)
        return original(sets)

    monkeypatch.setattr(jaccard_join, "_intersections", spy_intersections)
    starts, sizes = np.random.default_rng(4).integers(
        [[0], [60]], [[3_000], [80]], (2, 700)
    )
    sets = [
        np.arange(start, start + size, dtype=np.uint64)
        for start, size in zip(starts, sizes)
    ]
    overlaps = np.maximum(
        np.minimum.outer(starts + sizes, starts + sizes)
        - np.maximum.outer(starts, starts),
        0,
    )
    is_similar = overlaps * threshold.denominator >= threshold.numerator * (
        np.add.outer(sizes, sizes) - overlaps
    )
    pairs = np.concatenate(
        list(
            jaccard_join._join_region(sets, sizes, np.zeros(700, np.int64), threshold)
        ),
        axis=1,
    )
    assert sorted(pairs.T.tolist()) == np.argwhere(np.triu(is_similar, 1)).tolist()
    # At a radius of 1/2, every window covers every pivot, so nothing can be pruned.
    assert sum(comparison_counts) < len(sets) ** 2 / 5 or threshold == Fraction(1, 2)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(5), 60)
    expected = [
        (1, text),
        (4, "alone"),
        (5, "sent twice"),
        (6, None),
        (7, ""),
        (8, ""),
        (None, text),
        (None, text),
    ]
    docs = make_documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text.upper()),
            (3, f"{text} more"),
            (5, "sent twice"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert bag_of(deduplicated, "doc_id", "text", "row", "stays") == multiset(
        *[(*row, "extra", "extra") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_documents_without_words_are_singletons(spark):
    clusters = cluster_by_jaccard(make_documents(spark, [(1, None), (2, ""), (3, "")]))
    assert bag_of(clusters, *COLUMNS) == multiset(
        (1, 0, 0, 1), (2, 0, 0, 2), (3, 0, 0, 3)
    )
