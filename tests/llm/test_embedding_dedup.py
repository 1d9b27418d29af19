from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm.embedding_dedup import cluster_by_cosine
from orderflow.llm.quantiser import fit_quantiser, learn_rotation, unit_vectors
from tests.llm.corpus import brute_force_components, make_vectors
from tests.samples import INFINITY, NAN, multiset, bag_of, collect_rows


def make_embeddings(spark, rows):
    return make_vectors(spark, rows, "embedding", pa.float32())


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    directions = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        directions - vectors * (vectors * directions).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = unit_vectors(rng.standard_normal((400, 64)) + 0.4)
    neighbours = np.vstack(
        [
            rotate_to_cosine(originals[:300], 0.9301, rng),
            rotate_to_cosine(originals[300:], 0.9299, rng),
        ]
    )
    rows = list(enumerate(np.vstack([originals, neighbours * 7]).tolist()))
    duplicates = dict(
        collect_rows(
            cluster_by_cosine(make_embeddings(spark, rows)).filter("NOT kept"),
            "vec_id",
            "component_id",
        )
    )
    assert all(
        vec_id == 400 + component_id and component_id < 300
        for vec_id, component_id in duplicates.items()
    )
    assert len(duplicates) / 300 >= 0.95


@pytest.mark.usefixtures("as_if_large")
def test_dense_cluster_is_tiled_and_each_edge_is_counted_once(spark):
    rng = np.random.default_rng(2)
    centres = unit_vectors(rng.standard_normal((30, 32)))
    vectors = rotate_to_cosine(
        centres[[0] * 60 + [1] * 8 + list(range(30))], 0.9995, rng
    ).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:20], vectors[:5]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    cosines = (
        unit_vectors(vectors.astype(float)) @ unit_vectors(vectors.astype(float)).T
    )
    expected = brute_force_components(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.93
    )
    clusters = cluster_by_cosine(
        make_embeddings(spark, zip(ids, vectors.tolist(), labels)),
        within="label",
        tile_size=12,
    )
    assert bag_of(clusters) == Counter(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, expected)
    )


def test_edge_case_rows_are_singletons_and_duplicates_are_clustered(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 0), (24, [-1.0, 0.0], 0)]
    duplicates = [(30, [1e-30, 0.0], 0), (30, [1e-30, 0.0], 0), (31, [3e38, 0.0], 0)]
    assert bag_of(
        cluster_by_cosine(make_embeddings(spark, rows + duplicates), within="label")
    ) == multiset(
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in rows],
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_cosine(make_embeddings(spark, [])).isEmpty()


def test_rotation_reduces_quantisation_error_and_balances_bits():
    vectors = np.random.default_rng(3).standard_normal((2_000, 16)) * np.geomspace(
        3, 0.1, 16
    )
    before, after = (
        vectors @ learn_rotation(vectors, np.random.default_rng(4), steps)
        for steps in (0, 30)
    )
    errors = [
        np.square(np.sign(rotated) - rotated).sum()
        for rotated in (vectors, before, after)
    ]
    assert errors == sorted(errors, reverse=True)
    assert np.linalg.norm(after, axis=1) == pytest.approx(
        np.linalg.norm(vectors, axis=1)
    )
    assert (after > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("dimensions", "key_bits", "offset"),
    [(2, 8, 0), (64, 16, 0), (64, 8, 1.5), (300, 12, 0)],
)
def test_quantiser_adds_enough_hash_tables_to_recall_held_out_pairs(
    dimensions, key_bits, offset
):
    rng = np.random.default_rng(5)
    train, held_out = unit_vectors(
        rng.standard_normal((1_200, dimensions)) + offset
    ).reshape(2, 600, -1)
    quantiser = fit_quantiser(train, key_bits, threshold=0.93, recall=0.99)
    assert (
        quantiser.keys(held_out)
        == quantiser.keys(rotate_to_cosine(held_out, 0.93, rng))
    ).any(axis=1).mean() >= 0.95
