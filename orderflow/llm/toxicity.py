"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). An n-gram's ratio measures how much more likely it is in toxic text
than in clean text. Features are log-scaled n-gram counts multiplied by those ratios, so the
regression only has to learn a correction to the naive Bayes estimate.

Only n-grams with a positive ratio become features. Abuse is typically a few words in otherwise benign
text, and if benign words had features, enough of them would outweigh the toxic signal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    segment_ids,
    text_blocks,
)
from orderflow.llm.memory import SMALL_BATCH_CONF, iter_releasing_memory
from orderflow.llm.words import text_or_empty
from orderflow.workspace import cached, session_conf

_BUCKET_BITS = 22
_BLOCK_BYTES = 1 << 18
_EXAMPLES_PER_TASK = 1_000
_MAX_BROADCAST_IDS = 2_000_000
# Added to each feature vector's squared norm so that normalization does not inflate a few weak n-grams.
_LENGTH_FLOOR = 100.0
_STEPS = 300


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. ``examples_per_class`` caps the training sample and ``features`` caps the selected n-grams.

    Ratios use additive smoothing: each n-gram is treated as also occurring in ``smoothing`` typical
    texts, which shrinks the ratios of rare n-grams towards 0.
    """

    shortest_ngram: int = 3
    longest_ngram: int = 5
    examples_per_class: int = 10_000
    features: int = 4096
    smoothing: float = 16.0
    penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hash ``buckets`` with their log-count ``ratios`` and learned ``weights``."""

    settings: ToxicitySettings
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored as having no features."""

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = _bucket_to_feature_index(self.buckets)
            for texts in iter_releasing_memory(batches):
                margins = [np.zeros(0)]
                for block in text_blocks(
                    [pa.record_batch({"text": texts})], _BLOCK_BYTES
                ):
                    rows, features, values = _extract_features(
                        block["text"], feature_lookup, self.ratios, self.settings
                    )
                    margins.append(
                        np.bincount(rows, values * self.weights[features], len(block))
                    )
                yield pa.array(_sigmoid(np.concatenate(margins) + self.bias))

        return predict_toxicity(text_or_empty(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Sampling uses a hash of the id, so it is deterministic. Null labels and labels with no matching
    document are ignored. Texts are deduplicated and treated as toxic if any of their labels is toxic.
    With no toxic examples, including when either input is empty, the model scores every text below 0.5.
    """
    valid_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.examples_per_class)
        for label in (0, 1)
    )
    sampled_labels = clean.union(toxic)
    if 2 * settings.examples_per_class <= _MAX_BROADCAST_IDS:
        sampled_labels = F.broadcast(sampled_labels)
    labelled_docs = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = (
        labelled_docs.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .coalesce(math.ceil(2 * settings.examples_per_class / _EXAMPLES_PER_TASK))
    )
    with session_conf(docs.sparkSession, SMALL_BATCH_CONF), cached(examples):
        buckets, ratios = _log_count_ratios(examples, settings)
        sample = _collect_features(examples, buckets, ratios, settings)
    weights, bias = _fit_logistic(sample, len(buckets), settings.penalty)
    return ToxicityModel(settings, buckets, ratios, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``, else 0) for each row of ``docs``.

    The score depends only on the text, which is never truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    scores = docs.select("doc_id", model.score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows scoring below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(model.score("text") < threshold)


def _log_count_ratios(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets most predictive of toxicity and their log-count ratios."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _BUCKET_BITS, np.int32)
        for block in text_blocks(batches, _BLOCK_BYTES):
            rows, buckets, _ = count_pairs(
                *map(np.concatenate, zip(*_ngrams(block["text"], settings)))
            )
            np.add.at(
                counts, buckets << 1 | block["toxic"].to_numpy()[rows], np.int32(1)
            )
        clean_counts, toxic_counts = counts.reshape(-1, 2).T
        buckets = np.flatnonzero(clean_counts | toxic_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "clean": clean_counts[buckets],
                "toxic": toxic_counts[buckets],
            }
        )

    class_sizes = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    if not all(class_sizes.values()):
        return np.zeros(0, np.int64), np.zeros(0)
    priors = {
        "clean": class_sizes[0] / sum(class_sizes.values()),
        "toxic": class_sizes[1] / sum(class_sizes.values()),
    }

    def smoothed(label: str, pseudocount: float) -> Column:
        return F.sum(label) / priors[label] + pseudocount

    ratio = F.log(
        smoothed("toxic", settings.smoothing) / smoothed("clean", settings.smoothing)
    )
    # Log-likelihood ratio against the null hypothesis that the n-gram is independent of the label.
    total = F.sum("toxic") + F.sum("clean") + 2
    llr = sum(
        prior * smoothed(label, 2) * F.log(smoothed(label, 2) / total)
        for label, prior in priors.items()
    )
    top_features = (
        examples.mapInArrow(
            count_doc_frequencies, "bucket bigint, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(ratio.alias("ratio"), llr.alias("evidence"))
        .filter(F.col("ratio") > 0)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(settings.features)
        .collect()
    )
    return np.array([row.bucket for row in top_features], np.int64), np.array(
        [row.ratio for row in top_features]
    )


def _collect_features(
    examples: DataFrame,
    buckets: np.ndarray,
    ratios: np.ndarray,
    settings: ToxicitySettings,
) -> pa.Table:
    """Collect the bounded sample in deterministic order, with each example's label, ``features`` and ``values``."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_lookup = _bucket_to_feature_index(buckets)
        for block in text_blocks(batches, _BLOCK_BYTES):
            rows, features, values = _extract_features(
                block["text"], feature_lookup, ratios, settings
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
            feature_batch = block.drop_columns("text")
            for name, column in {
                "features": features.astype(np.int32),
                "values": values.astype(np.float32),
            }.items():
                feature_batch = feature_batch.append_column(
                    name, pa.ListArray.from_arrays(offsets, column)
                )
            yield feature_batch

    schema = "digest bigint, toxic int, features array<int>, values array<float>"
    sample = examples.select(
        F.xxhash64("text").alias("digest"), "toxic", "text"
    ).mapInArrow(featurize, schema)
    return sample.toArrow().sort_by("digest")


def _fit_logistic(
    sample: pa.Table, num_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression by Nesterov accelerated gradient descent; return weights and bias."""
    rows = segment_ids(pc.list_value_length(sample["features"]).to_numpy())
    features, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    # Always add one empty clean example to bias texts with no features towards the clean class.
    labels = np.append(sample["toxic"].to_numpy(), 0)
    # A full sample is class-balanced. Otherwise, square-root class weights partially correct the imbalance.
    num_clean, num_toxic = np.maximum(np.bincount(labels, minlength=2), 1)
    sample_weights = np.where(labels == 1, math.sqrt(num_clean / num_toxic), 1.0)

    def gradient(coef: np.ndarray) -> np.ndarray:
        errors = sample_weights * (
            _sigmoid(np.bincount(rows, values * coef[features], len(labels)) + coef[-1])
            - labels
        )
        return np.append(
            np.bincount(features, values * errors[rows], num_features)
            + penalty * coef[:-1],
            errors.sum(),
        )

    # Including the bias term, each example's norm is at most sqrt(2), which bounds the curvature of the loss.
    step_size = 1 / (sample_weights.sum() / 2 + penalty)
    current = previous = np.zeros(num_features + 1)
    for step in range(_STEPS):
        lookahead = current + step / (step + 3) * (current - previous)
        previous = current
        current = lookahead - step_size * gradient(lookahead)
    return current[:-1], float(current[-1])


def _ngrams(
    texts: pa.Array, settings: ToxicitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the row indices and hash buckets of all n-grams in ``texts``."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    rows = segment_ids([len(text) for text in padded]).astype(np.int32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, settings.longest_ngram + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * 0x9E3779B1
        if length >= settings.shortest_ngram:
            is_same_row = rows[: len(hashes)] == rows[length - 1 :]
            yield rows[length - 1 :][is_same_row], hashes[is_same_row] >> (
                32 - _BUCKET_BITS
            )


def _bucket_to_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash bucket to its index in ``buckets``, or -1 if absent."""
    feature_lookup = np.full(
        1 << _BUCKET_BITS, -1, np.min_scalar_type(-1 - len(buckets))
    )
    feature_lookup[buckets] = np.arange(len(buckets))
    return feature_lookup


def _extract_features(
    texts: pa.Array,
    feature_lookup: np.ndarray,
    ratios: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, feature, value) arrays. Each row's L2 norm is at most 1, regardless of text length."""
    matches = []
    for rows, buckets in _ngrams(texts, settings):
        features = feature_lookup.take(buckets)
        matched_indices = np.flatnonzero(features >= 0)
        matches.append((rows[matched_indices], features[matched_indices]))
    rows, features, counts = count_pairs(*map(np.concatenate, zip(*matches)))
    values = (1 + np.log(counts)) * ratios[features]
    return (
        rows,
        features,
        values / np.sqrt(np.bincount(rows, values**2) + _LENGTH_FLOOR)[rows],
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
