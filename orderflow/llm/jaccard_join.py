"""Exact Jaccard similarity self-join over document word shingles, implemented as a metric-space join.

Jaccard distance (1 - similarity) is a metric, so the join finds all pairs within a radius r. A region
of shingle sets is partitioned into Voronoi cells around sampled pivots. Each set's home cell is that of
its nearest pivot. The set is also replicated to each earlier cell whose pivot is at most 2r further away:
by the triangle inequality, these contain all its matches from earlier cells. Cells are split recursively,
by Spark until they fit in a task and then in memory, and the leaf cells are compared exactly.

The initial regions are the neighbourhoods from :mod:`orderflow.llm.shingles`. A region that pivots fail
to split is divided into chunks of bounded size, and a set is compared only with chunks that contain one
of its rare shingles. Cost is therefore roughly linear for sparsely connected texts, however long the
chains. In a dense cluster of near-duplicates, all pairs of chunks are compared: that work is distributed
across executors but, like the number of links, is quadratic in the number of distinct texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.arrays import count_pairs, segment_ids
from orderflow.llm.links import (
    SUMMARY_SCHEMA,
    TILE_MASK_BITS,
    into_tiles,
    pairs_to_compare,
    summarise_links,
    with_components,
)
from orderflow.llm.shingles import shared_rare_shingles, shingle_sets
from orderflow.operators.components import connected_components
from orderflow.operators.ordered import running_sum, apply_windows_in_blocks
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize

# A region's load is its shingle count plus this overhead per set, so it bounds both data size and pair count.
PER_SET_LOAD = 1000
MAX_TASK_LOAD = 1_000_000

_PIVOT_SAMPLE_SIZE = 16
_LEAF_SETS = 8
# Maximum distance from a set to its home pivot. Other sets go to a final outlier cell, which needs no replicas.
_PIVOT_SEPARATION = 0.5
# A split is accepted only if at most this fraction of the region's pairs remains to be compared.
_MAX_SPLIT_COST_RATIO = 0.75
_MASK_BITS = 63
_ROUNDING_MARGIN = 1e-9
_MATRIX_CELLS = 1 << 22
_MAX_BROADCAST_IDS = 2_000_000


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by linking all pairs with Jaccard similarity >= ``threshold``.

    Each text is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased and
    identified by 64-bit hashes. A shorter text is a single shingle. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked directly) and
    ``component_id`` (the smallest id in the connected component). Other columns are ignored.
    ``task_load`` affects only the execution plan.

    Null and blank texts are never linked, nor are rows with a null id, which get a null component.
    Long texts are not truncated, and the threshold is inclusive. Duplicate rows link to each other,
    and linked rows with the same id share a component. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle needs at least one word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = shingle_sets(docs, shingle_words, exact_threshold)
    distinct_sets = _distinct_sets(sets)
    contacts = shared_rare_shingles(distinct_sets)
    regions = _split_regions(
        _initial_regions(distinct_sets, contacts), float(1 - exact_threshold), task_load
    )

    def join_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("fingerprint")
        sizes = members["n_shingles"].to_numpy()
        masks = members["mask"].to_numpy()
        links = _join_region(_decode_shingles(members), sizes, masks, exact_threshold)
        return summarise_links(members, *np.concatenate(list(links), axis=1))

    summaries = (
        _tiles(regions, contacts, task_load)
        .groupBy("region", "tile")
        .applyInArrow(join_tile, SUMMARY_SCHEMA)
    )
    return with_components(
        sets.select("doc_id", "n_shingles", "fingerprint"), "doc_id", summaries
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each component from :func:`cluster_by_jaccard`.

    All columns are preserved. Rows with the same id and text are reduced to one. All rows with a null
    id are kept, as are blank texts.
    """
    duplicate_ids = materialize(
        cluster_by_jaccard(docs, threshold, shingle_words)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("stays") | (F.col("rows") > 1))
        .drop("rows"),
        "duplicates",
    )
    if duplicate_ids.count() <= _MAX_BROADCAST_IDS:
        duplicate_ids = F.broadcast(duplicate_ids)
    flagged = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left"
    )
    deduplicated = (
        flagged.filter("stays")
        .groupBy("doc_id", F.xxhash64("row.text"))
        .agg(F.first("row").alias("row"))
    )
    return (
        flagged.filter(F.col("stays").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that may have a match, with the row count as ``copies`` and the smallest id as ``node``."""
    return (
        sets.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *[
                F.first(column).alias(column)
                for column in ("n_shingles", "shared", "rarest")
            ],
        )
    )


def _initial_regions(distinct_sets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per distinct set that has neighbours, with its ``region`` and that region's ``load``."""
    assigned = distinct_sets.select("fingerprint", "node", "n_shingles").join(
        connected_components(contacts), "node"
    )
    assigned = materialize(
        assigned.withColumn("region", F.col("component").cast("string")),
        "neighbourhoods",
    )
    loads = materialize(
        assigned.groupBy("region").agg(
            F.sum(F.col("n_shingles") + PER_SET_LOAD).alias("load")
        ),
        "loads",
    )
    region_lookup = salted_lookup_join(
        assigned.select("fingerprint", "region"), loads, ["region"]
    )
    members = (
        distinct_sets.drop("rarest")
        .join(region_lookup, "fingerprint")
        .withColumn("mask", F.lit(0).cast("bigint"))
    )
    return materialize(members, "regions")


def _split_regions(members: DataFrame, radius: float, task_load: int) -> DataFrame:
    """Split regions level by level until each fits in a task or splitting no longer saves enough work."""
    leaf_regions = []
    for bit in range(TILE_MASK_BITS, _MASK_BITS):
        oversized = members.filter(F.col("load") > task_load)
        if oversized.isEmpty():
            break
        leaf_regions.append(members.filter(F.col("load") <= task_load))
        assigned = materialize(
            _assign_cells(oversized, radius, task_load, seed=bit), "cells"
        )
        with_loads = salted_lookup_join(
            assigned,
            materialize(_compute_cell_loads(assigned), "cell-loads"),
            ["region"],
        )
        leaf_regions.append(
            with_loads.filter(~F.col("is_useful")).select(*members.columns)
        )
        replica_flag = F.when(
            F.col("cell") != F.array_max("cells"), 1 << bit
        ).otherwise(0)
        cell_members = with_loads.filter("is_useful").withColumn(
            "cell", F.explode("cells")
        )
        cell_members = cell_members.withColumns(
            {
                "region": F.concat_ws("/", "region", "cell"),
                "load": F.col("cell_loads")[F.col("cell")],
                "mask": F.col("mask").bitwiseOR(replica_flag),
            }
        )
        members = materialize(cell_members.select(*members.columns), "regions")
    return reduce(DataFrame.unionByName, leaf_regions, members)


def _assign_cells(
    members: DataFrame, radius: float, task_load: int, seed: int
) -> DataFrame:
    """Add each member's assigned ``cells``, with its home cell last. Regions are processed in chunks."""
    n_chunks = F.ceil(F.col("load") / task_load)
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("fingerprint", F.lit(seed)))
    )
    pivot_candidates = (
        members.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _PIVOT_SAMPLE_SIZE)
        .select(
            "region", F.explode(F.sequence(F.lit(0), n_chunks - 1)), "draw", "shared"
        )
        .toDF("region", "piece", "draw", "shared")
    )

    def assign_chunk(chunk: pa.Table, candidates: pa.Table) -> pa.Table:
        cells = []
        if len(chunk):
            pivots = _select_pivots(_decode_shingles(candidates.sort_by("draw")))
            _, membership = _assign_voronoi_cells(
                _decode_shingles(chunk), chunk["n_shingles"].to_numpy(), pivots, radius
            )
            cells = [np.flatnonzero(row) for row in membership]
        return chunk.drop_columns("piece").append_column(
            "cells", pa.array(cells, pa.list_(pa.int64()))
        )

    chunks = members.withColumn(
        "piece", F.pmod(F.xxhash64("fingerprint"), n_chunks)
    ).groupBy("region", "piece")
    schema = f"{members.schema.toDDL()}, cells array<bigint>"
    return chunks.cogroup(pivot_candidates.groupBy("region", "piece")).applyInArrow(
        assign_chunk, schema
    )


def _compute_cell_loads(assigned: DataFrame) -> DataFrame:
    """Compute each region's cell loads and whether the split saves enough work to be applied."""
    return (
        assigned.select(
            "region", "load", "n_shingles", F.explode("cells").alias("cell")
        )
        .groupBy("region", "load", "cell")
        .agg(F.sum(F.col("n_shingles") + PER_SET_LOAD).alias("cell_load"))
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "cell_load"))).alias(
                "cell_loads"
            ),
            (
                F.sum(F.pow(F.col("cell_load") / F.col("load"), 2))
                <= _MAX_SPLIT_COST_RATIO
            ).alias("is_useful"),
        )
    )


def _tiles(members: DataFrame, contacts: DataFrame, task_load: int) -> DataFrame:
    """Return one row per member and assigned ``tile``. A region that fits in a task is a single tile."""
    n_chunks = F.ceil(F.col("load") / task_load)
    small = into_tiles(members.filter(n_chunks == 1), n_chunks)
    large = members.filter(n_chunks > 1)
    if large.isEmpty():
        return small
    large = large.withColumn("member", F.xxhash64("fingerprint"))
    routed = large.join(
        _route_members(large, contacts, task_load), ["region", "member"]
    )
    return small.unionByName(
        into_tiles(routed, n_chunks, (F.col("piece"), F.col("to_meet"))).select(
            *small.columns
        )
    )


def _route_members(
    members: DataFrame, contacts: DataFrame, task_load: int
) -> DataFrame:
    """Map each (``region``, ``member``) to its chunk (``piece``) and the chunks sharing a rare shingle (``to_meet``).

    Members are sorted by their smallest neighbour before chunking, so most matching pairs share a chunk.
    """
    member_key = ["region", "member"]
    shingle_key = ["region", "shingle"]
    edges = members.select(
        *member_key, "node", (F.col("n_shingles") + PER_SET_LOAD).alias("own_load")
    ).join(contacts, "node")
    edges = materialize(edges.drop("node"), "contacts")
    anchors = edges.groupBy(*member_key).agg(
        F.min("neighbour").alias("anchor"), F.max("own_load").alias("own_load")
    )
    running_loads = apply_windows_in_blocks(
        anchors,
        ["region"],
        ["anchor", "member"],
        {"end": running_sum(F.col("own_load"))},
    )
    chunk_id = F.floor((F.col("end") - F.col("own_load")) / task_load)
    member_chunks = materialize(
        running_loads.select(*member_key, chunk_id.alias("piece")), "pieces"
    )
    edges = edges.select(*member_key, "shingle").join(member_chunks, member_key)
    routes = (
        salted_lookup_join(
            edges,
            edges.groupBy(*shingle_key).agg(F.collect_set("piece").alias("holders")),
            shingle_key,
        )
        .select(*member_key, "piece", F.explode("holders").alias("holder"))
        .groupBy(*member_key, "piece")
        .agg(F.collect_set("holder").alias("to_meet"))
    )
    return materialize(routes, "routes")


def _decode_shingles(members: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, np.uint64) for buffer in members["shared"].to_pylist()
    ]


def _join_region(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    masks: np.ndarray,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """Yield the matching pairs of an in-memory region as arrays of member indices with shape (2, n)."""
    bit = max(TILE_MASK_BITS, int(masks.max()).bit_length())
    if len(sets) > _LEAF_SETS and bit < _MASK_BITS:
        sample = np.random.default_rng(len(sets)).permutation(len(sets))[
            :_PIVOT_SAMPLE_SIZE
        ]
        home_cells, membership = _assign_voronoi_cells(
            sets, sizes, _select_pivots([sets[i] for i in sample]), float(1 - threshold)
        )
        if np.square(membership.mean(axis=0)).sum() <= _MAX_SPLIT_COST_RATIO:
            for cell in np.unique(home_cells):
                indices = np.flatnonzero(membership[:, cell])
                cell_masks = (
                    masks[indices]
                    | (home_cells[indices] != cell).astype(np.int64) << bit
                )
                for links in _join_region(
                    [sets[i] for i in indices], sizes[indices], cell_masks, threshold
                ):
                    yield indices[links]
            return
    overlap = _intersections(sets)
    # Evaluate overlap / (a + b - overlap) >= threshold in integer arithmetic.
    is_similar = overlap * (
        threshold.numerator + threshold.denominator
    ) >= threshold.numerator * np.add.outer(sizes, sizes)
    yield np.array(np.nonzero(is_similar & pairs_to_compare(masks)))


def _select_pivots(candidates: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Greedily select pivots more than ``_PIVOT_SEPARATION`` apart. Closer pivots would have overlapping cells."""
    sizes = np.array([len(candidate) for candidate in candidates])
    pivots = []
    is_eligible = np.ones(len(candidates), dtype=bool)
    while is_eligible.any():
        pivots.append(candidates[is_eligible.argmax()])
        is_eligible &= (
            _jaccard_distances(candidates, sizes, pivots[-1:])[:, 0] > _PIVOT_SEPARATION
        )
    return pivots


def _assign_voronoi_cells(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    pivots: Sequence[np.ndarray],
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a set-by-cell membership matrix that includes replicas."""
    distances = _jaccard_distances(sets, sizes, pivots)
    min_distances = distances.min(axis=1)
    home_cells = np.where(
        min_distances <= _PIVOT_SEPARATION, distances.argmin(axis=1), len(pivots)
    )
    replication_bound = (
        np.minimum(min_distances + 2 * radius, _PIVOT_SEPARATION + radius)
        + _ROUNDING_MARGIN
    )
    membership = np.arange(len(pivots) + 1) == home_cells[:, None]
    membership[:, :-1] |= (distances <= replication_bound[:, None]) & (
        np.arange(len(pivots)) < home_cells[:, None]
    )
    return home_cells, membership


def _jaccard_distances(
    sets: Sequence[np.ndarray], sizes: np.ndarray, pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Jaccard distance from each set to each pivot. ``sizes`` also counts shingles unique to a set."""
    shingles = np.concatenate(sets)
    set_ids = segment_ids([len(shingle_set) for shingle_set in sets])
    distances = np.empty((len(sets), len(pivots)))
    for i, pivot in enumerate(pivots):
        is_in_pivot = (
            pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
        )
        overlap = np.bincount(set_ids[is_in_pivot], minlength=len(sets))
        distances[:, i] = 1 - overlap / (sizes + len(pivot) - overlap)
    return distances


def _intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Shingles are numbered by first occurrence and processed in blocks. Each product includes only the
    sets with a shingle in that block, which are few unless all sets are similar.
    """
    _, first_indices, inverse = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True
    )
    shingle_ids = np.argsort(np.argsort(first_indices))
    columns, rows, _ = count_pairs(
        shingle_ids[inverse], segment_ids([len(shingle_set) for shingle_set in sets])
    )
    block_width = max(1, _MATRIX_CELLS // len(sets))
    split_points = np.searchsorted(
        columns, np.arange(block_width, len(shingle_ids), block_width)
    )
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for block_rows, block_columns in zip(
        np.split(rows, split_points), np.split(columns % block_width, split_points)
    ):
        in_block = np.bincount(block_rows, minlength=len(sets)) > 0
        incidence = np.zeros((in_block.sum(), block_columns[-1] + 1), np.float32)
        incidence[np.cumsum(in_block)[block_rows] - 1, block_columns] = 1
        overlap[np.ix_(in_block, in_block)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return overlap
