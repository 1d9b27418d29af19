"""Shared helpers for similarity joins: tiling of oversized groups and connected-component labelling.

Rows with identical content share a ``fingerprint`` and are deduplicated into a single member, with
their minimum id as ``node`` and their row count as ``copies``. Links (matching pairs) never leave
the task that finds them. Each task emits only a link count and one spanning edge per member, so
a large cluster of near-duplicates is never materialized as a table of pairs.

A member may be replicated to several tasks. A task compares two members only if their ``mask``
values share no bits, which ensures that each pair is counted exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize

SUMMARY_SCHEMA = "fingerprint string, node bigint, neighbour bigint, n_links bigint"
TILE_MASK_BITS = 2


def into_tiles(
    members: DataFrame, pieces: Column, route: tuple[Column, Column] | None = None
) -> DataFrame:
    """Split each group into ``pieces`` buckets and assign a ``tile`` to each bucket and bucket pair to compare.

    ``route`` holds a member's own bucket and the array of buckets that may contain its matches. By
    default, members are hash-partitioned and compared against every bucket. A two-bucket tile compares
    only cross-bucket pairs, which is enforced through the lowest two bits of ``mask``.
    """
    own_bucket, candidate_buckets = route or (
        F.pmod(F.xxhash64("fingerprint"), pieces),
        F.sequence(F.lit(0), pieces - 1),
    )
    other_bucket = F.col("other_piece")
    side_mask = (
        F.when(own_bucket < other_bucket, 1)
        .when(own_bucket > other_bucket, 2)
        .otherwise(0)
    )
    return (
        members.withColumn("other_piece", F.explode(candidate_buckets))
        .withColumn(
            "tile",
            F.least(own_bucket, other_bucket) * pieces
            + F.greatest(own_bucket, other_bucket),
        )
        .withColumn("mask", F.col("mask").bitwiseOR(side_mask))
        .drop("other_piece")
    )


def pairs_to_compare(masks: np.ndarray) -> np.ndarray:
    """Return a strictly upper-triangular boolean matrix marking the pairs this task must compare."""
    return np.triu(masks[:, None] & masks[None, :] == 0, 1)


def summarise_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one ``SUMMARY_SCHEMA`` row per linked member, given the row indices of each link's endpoints."""
    copies = members["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(members)) + np.bincount(
        right, copies[left], len(members)
    )
    linked_indices = np.flatnonzero(n_links)
    nodes = members["node"].to_numpy()
    return pa.table(
        {
            "fingerprint": members["fingerprint"].take(linked_indices),
            "node": nodes[linked_indices],
            "neighbour": nodes[
                _find_component_roots(len(members), left, right)[linked_indices]
            ],
            "n_links": n_links[linked_indices].astype(np.int64),
        }
    )


def with_components(df: DataFrame, id_column: str, summaries: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with ``n_links`` and ``component_id``, the minimum id in the connected component.

    Exact duplicates count as linked to each other. Rows with a null fingerprint have no links.
    """
    summaries = materialize(summaries, "link-summaries")
    components = materialize(connected_components(summaries), "components")
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        "component-ids",
    )
    fingerprinted_df = df.filter(F.col("fingerprint").isNotNull())
    component_lookup = (
        fingerprinted_df.groupBy("fingerprint")
        .agg(F.min(id_column).alias("node"), F.count("*").alias("copies"))
        .join(
            summaries.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links")),
            "fingerprint",
            "left",
        )
        .join(
            salted_lookup_join(components, component_ids, ["component"]), "node", "left"
        )
        .select(
            "fingerprint",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "node").alias("component_id"),
        )
    )
    null_fingerprint_df = df.filter(F.col("fingerprint").isNull()).withColumns(
        {"n_links": F.lit(0).cast("bigint"), "component_id": F.col(id_column)}
    )
    return (
        salted_lookup_join(
            fingerprinted_df, materialize(component_lookup, "classes"), ["fingerprint"]
        )
        .unionByName(null_fingerprint_df)
        .drop("fingerprint")
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, using vectorized union-find with path compression."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
