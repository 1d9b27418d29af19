"""Build document shingle sets and group them into candidate neighbourhoods for similarity search.

Unrelated texts are all at Jaccard distance 1 from each other and from any pivot, so pivots cannot
separate them. Two lossless filters based on rare shingles are applied first:

- Overlap bound: at most s = n - ceil(threshold * n) of a set's n shingles can be missing from a similar
  set. If more than s occur nowhere else in the corpus, the set has no match.
- Prefix filter: with shingles sorted by ascending frequency, two similar sets share one of their first
  s + 1. Sets that are not transitively connected by prefix shingles are in different neighbourhoods.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    count_pairs,
    extend_hashes,
    lengths_to_offsets,
    segment_ids,
    positions_in_segments,
)
from orderflow.llm.counting import BlockedCorpus, TotalsLookup
from orderflow.llm.memory import SMALL_BATCH_CONF
from orderflow.llm.words import TokenizedTexts, text_or_empty
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize, session_conf

_SET_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint string, shared binary, rarest array<bigint>"
# Frequencies are keyed by a hash prefix this many bits longer than the bit length of the corpus size
# in bytes. A collision only overestimates a shingle's frequency, so no similar pair is missed.
_SPARE_KEY_BITS = 4


def shingle_sets(docs: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``n_shingles``, plus shingle data for sets that may have a match.

    These candidates also get a ``fingerprint``, the sorted 64-bit hashes of the shingles ``shared`` with
    any other row, and the ``rarest`` of those hashes, at least one of which any similar set must contain.
    """
    corpus = BlockedCorpus(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text"))
    )
    unused_bits = max(0, 64 - corpus.size_bytes.bit_length() - _SPARE_KEY_BITS)

    def count_shingles(
        _: pa.RecordBatch, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, hash_indices = _shingles(tokenized, shingle_words)
        return hashes >> unused_bits << unused_bits, np.bincount(hash_indices)

    def build_sets(
        batch: pa.RecordBatch, tokenized: TokenizedTexts, lookup_totals: TotalsLookup
    ) -> pa.Table:
        hashes, row_indices, hash_indices = _shingles(tokenized, shingle_words)
        frequencies = lookup_totals(hashes >> unused_bits << unused_bits)[hash_indices]
        sizes = np.bincount(row_indices, minlength=len(batch))
        singleton_counts = np.bincount(
            row_indices[frequencies == 1], minlength=len(batch)
        )
        slack = (
            np.array([size - math.ceil(threshold * size) for size in sizes.tolist()])
            - singleton_counts
        )
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(sizes)
        fingerprints, shared, rarest = ([None] * len(batch) for _ in range(3))
        for row in np.flatnonzero(has_id & (sizes > 0) & (slack >= 0)):
            row_slice = slice(offsets[row], offsets[row + 1])
            row_hashes = hashes[hash_indices[row_slice]].view(np.int64)
            row_freqs = frequencies[row_slice]
            fingerprints[row] = xxhash.xxh3_128_hexdigest(row_hashes)
            shared[row] = row_hashes[row_freqs > 1].tobytes()
            rarest[row] = row_hashes[
                np.argsort(row_freqs, kind="stable")[singleton_counts[row] :][
                    : slack[row] + 1
                ]
            ]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.string()),
                "shared": pa.array(shared, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
            }
        )

    with session_conf(docs.sparkSession, SMALL_BATCH_CONF):
        return materialize(
            corpus.map(corpus.count(count_shingles), build_sets, _SET_SCHEMA),
            "shingle-sets",
        )


def shared_rare_shingles(distinct_sets: DataFrame) -> DataFrame:
    """Return an edge for each rare ``shingle`` that a ``node`` in ``distinct_sets`` shares with another node.

    ``neighbour`` is the smallest node containing the shingle. The connected components are the neighbourhoods.
    """
    postings = materialize(
        distinct_sets.select("node", F.explode("rarest").alias("shingle")),
        "rare-shingles",
    )
    min_node_by_shingle = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return salted_lookup_join(postings, min_node_by_shingle, ["shingle"]).select(
        "node", "shingle", "neighbour"
    )


def _shingles(
    tokenized: TokenizedTexts, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct ``n``-word shingle hashes and its distinct (row index, hash index) pairs."""
    # Zero-pad each text so that shingles never cross text boundaries and a short text still yields one shingle.
    padded_lengths = tokenized.lengths + n - 1
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[
        np.arange(len(tokenized.words)) + segment_ids(tokenized.lengths) * (n - 1)
    ] = tokenized.vocabulary[tokenized.words]
    shingle_counts = np.maximum(tokenized.lengths - n + 1, tokenized.lengths > 0)
    row_indices = segment_ids(shingle_counts)
    starts = lengths_to_offsets(padded_lengths)[row_indices] + positions_in_segments(
        shingle_counts
    )
    hashes = padded[starts]
    for word_offset in range(1, n):
        hashes = extend_hashes(hashes, padded[word_offset:][starts])
    distinct_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    return distinct_hashes, *count_pairs(row_indices, hash_indices)[:2]
