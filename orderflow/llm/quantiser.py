"""Binary vector codes learned by iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_MAX_TABLES = 128
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes centred unit vectors as sign bits under ``projection``, with ``key_bits`` bits per hash table.

    ``recall`` is the fraction of trial pairs, generated exactly at the similarity threshold, that collided
    in at least one table. ``radius`` is the maximum Hamming distance between the codes of a colliding pair.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int
    recall: float

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key for each hash table. Together, the keys form its binary code."""
        bits = (unit_vectors(vectors) - self.mean) @ self.projection > 0
        return (
            bits.reshape(len(vectors), -1, self.key_bits)
            @ (1 << np.arange(self.key_bits))
        ).astype(np.int32)


def fit_quantiser(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float, seed: int = 0
) -> Quantiser:
    """Fit enough hash tables to reach the target ``recall`` for pairs with cosine similarity ``threshold``.

    A rotation yields at most 64 bits, so longer codes concatenate several, each randomly initialised.
    If 128 tables cannot reach the target recall (e.g. with very few dimensions), the keys are shortened.
    """
    rng = np.random.default_rng(seed)
    sample = unit_vectors(sample)
    # A rotation moves its training points away from the bit boundaries, so measure recall on the held-out half.
    train = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    mean = train.mean(axis=0)
    left, right = (side - mean for side in _trial_pairs(held_out, threshold, rng))
    rotations = _rotations(train - mean, rng)
    projection = np.zeros((len(mean), 0))
    bit_mismatches = np.zeros((_TRIAL_PAIRS, 0), dtype=bool)
    for bits in range(key_bits, 0, -1):
        collided = np.zeros(_TRIAL_PAIRS, dtype=bool)
        for code_length in range(bits, bits * _MAX_TABLES + 1, bits):
            while projection.shape[1] < code_length:
                rotation = next(rotations)
                projection = np.hstack([projection, rotation])
                bit_mismatches = np.hstack(
                    [bit_mismatches, (left @ rotation > 0) != (right @ rotation > 0)]
                )
            collided |= ~bit_mismatches[:, code_length - bits : code_length].any(axis=1)
            if collided.mean() >= recall:
                radius = int(bit_mismatches[collided, :code_length].sum(axis=1).max())
                return Quantiser(
                    mean,
                    projection[:, :code_length],
                    bits,
                    radius,
                    float(collided.mean()),
                )
    # No code reaches the target recall. Fall back to a constant code, which makes every pair a candidate.
    return Quantiser(mean, np.zeros((len(mean), 1)), key_bits=1, radius=0, recall=1.0)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged. Rows are rescaled first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation that aligns centred ``points`` with the hypercube vertices, which balances their bits."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(iterations):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ codes)
        rotation = u @ vt
    return rotation


def _rotations(centred: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    _, eigenvectors = np.linalg.eigh(centred.T @ centred)
    principal_axes = eigenvectors[:, -_BITS_PER_ROTATION:]
    points = centred @ principal_axes
    while True:
        yield principal_axes @ learn_rotation(points, rng)


def _trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity ``cosine`` by rotating sampled vectors towards other, jittered samples."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    targets = targets + 0.01 * rng.standard_normal(targets.shape)
    orthogonal = unit_vectors(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
