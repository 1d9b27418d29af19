"""Near-duplicate detection for embeddings using multi-index Hamming search over learned binary codes.

Each distinct vector is encoded, and disjoint segments of its code serve as keys in several hash tables.
Vectors that share a bucket and whose full codes are close become candidate pairs; this stage shuffles
codes rather than vectors. Candidates are then joined back to their vectors and verified by exact cosine
similarity. Key length grows with the corpus to keep buckets small. Oversized buckets are compared in tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import as_matrix
from orderflow.llm.links import (
    SUMMARY_SCHEMA,
    into_tiles,
    pairs_to_compare,
    summarise_links,
    with_components,
)
from orderflow.llm.quantiser import Quantiser, fit_quantiser, unit_vectors
from orderflow.llm.vectors import is_finite
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize

_BUCKET_COLUMNS = ["scope", "table", "key"]
_TARGET_BUCKET_SIZE = 64
_MIN_KEY_BITS, _MAX_KEY_BITS = 8, 30


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.99,
    sample_size: int = 8192,
    tile_size: int = 512,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) by linking rows with cosine similarity >= ``threshold``.

    There are no false positives. About ``recall`` of the pairs exactly at the threshold are found, and
    recall is higher for more similar pairs. If ``within`` is set, only rows with the same value in that
    column are compared. The quantiser is fitted on at most ``sample_size`` distinct vectors, but all
    rows are indexed. ``tile_size`` affects only the execution plan.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``). Other columns are ignored.

    Rows with a null id, a null ``within`` value, or a null, empty, zero or non-finite vector are kept
    and never linked. Vectors of different dimensions never link. Duplicate rows link to each other,
    and linked rows with the same id share a component. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("the threshold and the recall must be in (0, 1]")
    fingerprinted = _with_fingerprint(embeddings, within)
    distinct_vectors = materialize(
        fingerprinted.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("scope").alias("scope"),
            F.first("embedding").alias("embedding"),
        ),
        "vectors",
    )
    scope_counts = distinct_vectors.groupBy("scope").count()
    n_vectors, max_scope_size, dim = scope_counts.agg(
        F.sum("count"), F.max("count"), F.max("scope.width")
    ).first()
    if n_vectors:
        key_bits = min(
            max(
                math.ceil(math.log2(max_scope_size / _TARGET_BUCKET_SIZE)),
                _MIN_KEY_BITS,
            ),
            _MAX_KEY_BITS,
        )
        quantiser = fit_quantiser(
            _sample_vectors(distinct_vectors, n_vectors, sample_size, dim),
            key_bits,
            threshold,
            recall,
        )
        candidates = _retrieve_candidates(
            _build_index(distinct_vectors, quantiser), quantiser.radius, tile_size
        )
        summaries = _rerank(
            candidates.join(distinct_vectors.drop("scope"), "fingerprint"),
            quantiser.radius,
            threshold,
        )
    else:
        summaries = embeddings.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    clusters = with_components(
        fingerprinted.select("vec_id", "fingerprint"), "vec_id", summaries
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _with_fingerprint(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add each row's comparison ``scope`` and its ``fingerprint``, which is null if the row cannot be linked."""
    group = F.col(within) if within else F.lit(0)
    is_valid_vector = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    can_link = F.col("vec_id").isNotNull() & group.isNotNull() & is_valid_vector
    hashes = [F.xxhash64(F.lit(seed), group, "embedding") for seed in range(2)]
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.struct(group.alias("group"), F.size("embedding").alias("width")).alias(
            "scope"
        ),
        F.when(can_link, F.format_string("%016x%016x", *hashes)).alias("fingerprint"),
    )


def _sample_vectors(
    distinct_vectors: DataFrame, n_vectors: int, sample_size: int, dim: int
) -> np.ndarray:
    """Sample at most ``sample_size`` vectors by content hash, so the sample is deterministic across runs."""
    prefiltered = distinct_vectors.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(n_vectors)) < 2 * sample_size
    )
    sample = prefiltered.orderBy("fingerprint").limit(sample_size).select("embedding")
    return as_matrix(sample.toArrow()["embedding"], dim, np.float64)


def _build_index(distinct_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Build one index entry per vector and hash table, with its bucket ``key`` and full ``code``."""

    @F.arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        keys = quantiser.keys(as_matrix(vectors, len(quantiser.mean), np.float64))
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int32())
        )

    codes = materialize(
        distinct_vectors.select(
            "fingerprint", "scope", encode("embedding").alias("code")
        ),
        "codes",
    )
    return codes.select(
        "*", F.posexplode("code").alias("table", "key"), F.lit(0).alias("mask")
    )


def _retrieve_candidates(entries: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return the index entries that form a candidate pair in their bucket, with the ``tile`` containing the pair."""
    sizes = materialize(
        entries.groupBy(*_BUCKET_COLUMNS).count().filter(F.col("count") > 1), "buckets"
    )
    tiles = into_tiles(
        salted_lookup_join(entries, sizes, _BUCKET_COLUMNS),
        F.ceil(F.col("count") / tile_size),
    ).drop("count")

    def filter_candidates(tile: pa.Table) -> pa.Table:
        pairs = _candidate_pairs(tile, radius)
        return tile.filter(pairs.any(axis=0) | pairs.any(axis=1))

    return tiles.groupBy(*_BUCKET_COLUMNS, "tile").applyInArrow(
        filter_candidates, tiles.schema
    )


def _rerank(candidates: DataFrame, radius: int, threshold: float) -> DataFrame:
    def verify_pairs(tile: pa.Table) -> pa.Table:
        vectors = unit_vectors(
            as_matrix(tile["embedding"], len(tile["embedding"][0]), np.float64)
        )
        return summarise_links(
            tile,
            *np.nonzero(
                _candidate_pairs(tile, radius) & (vectors @ vectors.T >= threshold)
            ),
        )

    return candidates.groupBy(*_BUCKET_COLUMNS, "tile").applyInArrow(
        verify_pairs, SUMMARY_SCHEMA
    )


def _candidate_pairs(tile: pa.Table, radius: int) -> np.ndarray:
    """Return a mask of the pairs within Hamming distance ``radius`` that share no bucket in an earlier table."""
    codes = as_matrix(tile["code"], len(tile["code"][0]), np.int32)
    current_table = tile["table"][0].as_py()
    pairs = pairs_to_compare(tile["mask"].to_numpy())
    distances = np.zeros(pairs.shape, np.uint16)
    for table, keys in enumerate(codes.T):
        key_distances = np.bitwise_count(keys[:, None] ^ keys[None, :])
        distances += key_distances
        if table < current_table:
            pairs &= key_distances > 0
    return pairs & (distances <= radius)
