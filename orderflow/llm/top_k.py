"""Exact top-k search by inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m slices, so a score is the sum of m partial scores. A tile holds one
slice of a query block and a row block, and produces a local list of partial scores per query.

1. Each tile emits its top k entries per query. The best of these candidates are fully scored, and
   the k-th score becomes the threshold: a lower bound on the true k-th score.
2. A row that meets the threshold scores at least threshold / m in some slice. Each tile emits the
   entries at or above that cutoff. Rows emitted by all slices tighten the threshold, and rows whose
   upper bound falls below it are pruned.
3. The missing partial scores of the remaining candidates are computed, and the top k are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import as_matrix
from orderflow.llm.vectors import inner_product
from orderflow.operators.ranking import top_n_per_key
from orderflow.workspace import materialize, shuffle_partitions

# Number of phase 1 candidates to fully score per requested result. A higher value only tightens the threshold.
_CANDIDATES_PER_RESULT = 20
_NO_THRESHOLD = -(2**62)
# Up to this squared norm, scores cannot overflow and every sum is exact in double precision.
_MAX_SQUARED_LENGTH = 2.0**53


def search_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_self: bool = True,
    slices: int = 2,
    block_size: int = 2048,
) -> DataFrame:
    """Return the top ``k`` of ``rows`` by inner product for each query in ``queries``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller id, and a query with fewer
    than ``k`` candidates returns them all. ``exclude_self`` excludes the row with the same id as the query.
    ``slices`` and ``block_size`` affect only the execution plan.

    Rows with a null id, vector or component, or a squared norm above 2^53, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Short and empty vectors are zero-padded.
    The result is empty if either input is empty.
    """
    if min(k, slices, block_size) < 1:
        raise ValueError("k, the slices and the block size must be positive")
    queries = materialize(_filter_valid_vectors(queries), "queries")
    # Among identical vectors only the smallest ids can win a tie, so keep k, plus one for the query itself.
    rows = materialize(
        top_n_per_key(_filter_valid_vectors(rows), ["vector"], ["vec_id"], k + 1).drop(
            "place"
        ),
        "rows",
    )
    scorer = _ScoreLists(queries, rows, slices, block_size, exclude_self)

    top_hits = top_n_per_key(
        scorer.heads(k),
        ["query_id"],
        [F.desc("partial"), "vec_id"],
        _CANDIDATES_PER_RESULT * k,
    )
    initial_candidates = scorer.resolve(
        materialize(_sum_partial_scores(top_hits), "nominees")
    )
    thresholds = materialize(_kth_score(initial_candidates, k, "bar"), "bars")

    # Integer ceil(threshold / m). Any partial score that a slice does not emit is below this cutoff.
    cutoff = F.expr(f"(bar + pmod(-bar, {slices})) div {slices}")
    partial_sums = materialize(
        _sum_partial_scores(
            scorer.reaching(thresholds.select("query_id", cutoff.alias("cutoff")))
        ),
        "entries",
    )
    refined_thresholds = _kth_score(
        partial_sums.filter(F.size("slices") == slices), k, "raised_bar"
    )
    combined_thresholds = materialize(
        thresholds.join(refined_thresholds, "query_id", "left"), "bars"
    )
    upper_bound = F.col("score") + (slices - F.size("slices")) * (cutoff - 1)
    candidates = partial_sums.join(combined_thresholds, "query_id", "left").filter(
        F.col("bar").isNull() | (upper_bound >= F.greatest("bar", "raised_bar"))
    )
    return _top_k_per_query(scorer.resolve(candidates), k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _ScoreLists:
    """Partial scores for all query-row pairs, computed per tile and never materialized."""

    def __init__(
        self,
        queries: DataFrame,
        rows: DataFrame,
        slices: int,
        block_size: int,
        exclude_self: bool,
    ):
        row_count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._slices = slices
        self._width = max(1, math.ceil((dimensions or 0) / slices))
        self._row_blocks = max(1, math.ceil(row_count / block_size))
        self._query_blocks = max(1, math.ceil(queries.count() / block_size))
        self._exclude_self = exclude_self
        self._queries = self._sliced(queries).toDF("query_id", "slice", "query_part")
        self._rows = self._sliced(rows).toDF("vec_id", "slice", "row_part")

    def heads(self, k: int) -> DataFrame:
        """Return the top ``k`` partial scores per query in each tile."""

        def top_k_mask(scores: np.ndarray, _: pa.StructArray) -> np.ndarray:
            mask = np.zeros(scores.shape, dtype=bool)
            local_k = min(k, scores.shape[1])
            np.put_along_axis(
                mask,
                np.argpartition(scores, -local_k, axis=1)[:, -local_k:],
                True,
                axis=1,
            )
            return mask

        return self._entries(self._queries, top_k_mask)

    def reaching(self, cutoffs: DataFrame) -> DataFrame:
        """Return the partial scores at or above each query's ``cutoff``, or all of them if it has no cutoff."""

        def cutoff_mask(scores: np.ndarray, queries: pa.StructArray) -> np.ndarray:
            return (
                scores
                >= queries.field("cutoff").fill_null(_NO_THRESHOLD).to_numpy()[:, None]
            )

        return self._entries(
            self._queries.join(cutoffs, "query_id", "left"), cutoff_mask
        )

    def resolve(self, candidates: DataFrame) -> DataFrame:
        """Compute the full ``score`` of each materialized candidate by adding its missing partial scores."""
        missing_slices = F.array_except(
            F.sequence(F.lit(0), F.lit(self._slices - 1)), "slices"
        )
        missing_scores = (
            candidates.select(
                "query_id", "vec_id", F.explode(missing_slices).alias("slice")
            )
            .join(self._rows, ["vec_id", "slice"])
            .join(self._queries, ["query_id", "slice"])
            .select(
                "query_id",
                "vec_id",
                inner_product("query_part", "row_part").alias("score"),
            )
        )
        partial_scores = candidates.select(*missing_scores.columns).union(
            missing_scores
        )
        return partial_scores.groupBy("query_id", "vec_id").agg(
            F.sum("score").alias("score")
        )

    def _sliced(self, vectors: DataFrame) -> DataFrame:
        subvectors = [
            F.slice("vector", 1 + index * self._width, self._width)
            for index in range(self._slices)
        ]
        return vectors.select("vec_id", F.posexplode(F.array(*subvectors)))

    def _entries(
        self,
        queries: DataFrame,
        mask_fn: Callable[[np.ndarray, pa.StructArray], np.ndarray],
    ) -> DataFrame:
        width = self._width
        exclude_self = self._exclude_self

        def score_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slice_index, query_block, row_block in zip(
                    batch["slice"], batch["queries"], batch["rows"]
                ):
                    query_block = query_block.values
                    row_block = row_block.values
                    query_ids = query_block.field("query_id").to_numpy()
                    row_ids = row_block.field("vec_id").to_numpy()
                    row_matrix = as_matrix(
                        row_block.field("row_part"), width, np.float64
                    )
                    scores = (
                        as_matrix(query_block.field("query_part"), width, np.float64)
                        @ row_matrix.T
                    )
                    if exclude_self:
                        scores[query_ids[:, None] == row_ids] = -np.inf
                    query_indices, row_indices = np.nonzero(
                        mask_fn(scores, query_block) & np.isfinite(scores)
                    )
                    yield pa.record_batch(
                        {
                            "query_id": query_ids[query_indices],
                            "vec_id": row_ids[row_indices],
                            "slice": pa.repeat(slice_index, len(query_indices)),
                            "partial": scores[query_indices, row_indices].astype(
                                np.int64
                            ),
                        }
                    )

        tile_keys = ["slice", "query_block", "row_block"]
        num_tasks = min(
            shuffle_partitions(queries.sparkSession),
            self._slices * self._query_blocks * self._row_blocks,
        )
        query_side = _replicate_blocks(
            queries, "query_id", self._query_blocks, self._row_blocks
        )
        row_side = _replicate_blocks(
            self._rows, "vec_id", self._row_blocks, self._query_blocks
        )
        query_side = query_side.toDF(
            "slice", "query_block", "queries", "row_block"
        ).repartition(num_tasks, *tile_keys)
        row_side = row_side.toDF(
            "slice", "row_block", "rows", "query_block"
        ).repartition(num_tasks, *tile_keys)
        tiles = query_side.hint("merge").join(row_side, tile_keys)
        return tiles.mapInArrow(
            score_tiles, "query_id bigint, vec_id bigint, slice int, partial bigint"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        .filter(F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _replicate_blocks(
    subvectors: DataFrame, id_column: str, num_blocks: int, num_replicas: int
) -> DataFrame:
    """Group subvectors by slice and hash block, then replicate each group per block on the other side of the join."""
    return (
        subvectors.groupBy(
            "slice",
            F.pmod(F.xxhash64(id_column), F.lit(num_blocks)).cast("int").alias("block"),
        )
        .agg(
            F.collect_list(F.struct(*subvectors.drop("slice").columns)).alias("members")
        )
        .withColumn(
            "opposite", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
    )


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    """Sum the partial scores of each query-row pair into ``score`` and collect the contributing ``slices``."""
    return partial_scores.groupBy("query_id", "vec_id").agg(
        F.sum("partial").alias("score"), F.collect_list("slice").alias("slices")
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        scores, ["query_id"], [F.desc("score"), "vec_id"], k
    ).withColumnRenamed("place", "rank")


def _kth_score(scores: DataFrame, k: int, output_column: str) -> DataFrame:
    return (
        _top_k_per_query(scores, k)
        .filter(F.col("rank") == k)
        .select("query_id", F.col("score").alias(output_column))
    )
