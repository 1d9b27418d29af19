"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source sampled at a rate of 1.4 includes every document once, and a second time with probability
0.4. Independent sampling would miss the target by several long documents. The cube method instead
runs a random walk on the inclusion probabilities that preserves the source's expected word and
document counts, until each probability is 0 or 1. This flight phase leaves at most two documents
undecided, and the landing phase rounds their probabilities.

Large sources run the flight phase in buckets (``piece``) of bounded size. Undecided documents are
pooled for further flight rounds, so the landing phase still runs only once per source.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import word_count
from orderflow.operators.skew import salted_lookup_join
from orderflow.workspace import materialize

_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9
# A pivot unit must retain at least this fraction of its step after projection, or rounding errors would grow.
_MIN_MOBILITY = 1e-4


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    piece_size: int = 1024,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``source``, ``text``).

    A fraction ``total_share`` of all words is allocated to sources by ``weights`` (``source``, ``weight``);
    see :func:`source_targets`. Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count),
    ``source_size``, ``target``, ``copies`` (0 to ``max_repeats``) and ``taken`` (``size * copies``).
    Each source is within half a document of its target. The sample depends on ``seed`` and the row
    contents, not on row order or partitioning. Other columns are ignored.

    Null sources and ids are treated as ordinary values. Null and empty texts have size 0 and are sampled
    at their source's rate; a source with no words is included once. Long texts are not truncated.
    Rows with the same id, source and text form one sampling unit and get the same number of copies.
    Empty input produces empty output.
    """
    sizes, copy_counts = _sample_copy_counts(
        docs, weights, total_share, max_repeats, seed, piece_size
    )
    plan = salted_lookup_join(sizes, copy_counts, ["unit"]).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select(
        "unit.doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    piece_size: int = 1024,
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as :func:`plan_mixture` samples it, keeping all columns."""
    _, copy_counts = _sample_copy_counts(
        docs, weights, total_share, max_repeats, seed, piece_size
    )
    keyed_df = docs.select(_sampling_unit().alias("unit"), F.struct("*").alias("row"))
    sampled_df = keyed_df.join(copy_counts.filter(F.col("copies") > 0), "unit")
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def source_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count to ``sources`` (``source``, ``source_size``).

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight until no target exceeds its cap. A missing, null or negative weight gives a target of 0.
    Multiple weights for the same source are summed.
    """
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = sources.join(
        weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    weighted_df = materialize(
        weighted_df.select(
            *sources.columns, F.greatest("weight", F.lit(0.0)).alias("weight")
        ),
        "sources",
    )
    cap = (F.col("source_size") * max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = weighted_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return weighted_df.select(
                *sources.columns, F.least(F.col("weight") * scale, cap).alias("target")
            )
        scale = next_scale


def run_flight_phase(
    probs: np.ndarray,
    row_counts: np.ndarray,
    word_counts: np.ndarray,
    draws: np.ndarray,
) -> np.ndarray:
    """Move all but at most two inclusion probabilities to 0 or 1, preserving expected row and word counts.

    Each step consumes one of the uniform ``draws`` and decides at least one unit. Steps are unbiased, so
    each unit is selected with its initial probability. Earlier units tend to be decided first.
    """
    probs = probs.copy()
    for draw in draws:
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        if len(undecided) <= _NUM_CONSTRAINTS:
            break
        p = probs[undecided]
        direction = _null_direction(
            row_counts[undecided], word_counts[undecided], freedom=p * (1 - p)
        )
        upper_ratio = direction / (1 - p)
        lower_ratio = direction / p
        forward_step = 1 / max(upper_ratio.max(), -lower_ratio.min())
        backward_step = 1 / max(lower_ratio.max(), -upper_ratio.min())
        updated = p + direction * (
            forward_step
            if draw * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probs[undecided] = np.where(
            np.abs(updated - 0.5) < 0.5 - _TOLERANCE, updated, updated > 0.5
        )
    return probs


def _null_direction(
    row_counts: np.ndarray, word_counts: np.ndarray, freedom: np.ndarray
) -> np.ndarray:
    """Project a step on the first movable unit (the pivot) onto the null space of both constraints.

    The correction is spread over all other units, weighted by ``freedom``, so it can offset even a long document.
    """
    basis = [row_counts / np.sqrt(freedom @ row_counts**2)]
    residual = word_counts - basis[0] * (freedom @ (basis[0] * word_counts))
    # The two constraints are linearly dependent when all documents have the same size.
    if np.abs(residual).max() > _TOLERANCE * word_counts.max():
        basis.append(residual / np.sqrt(freedom @ residual**2))
    is_immobile = freedom * sum(axis**2 for axis in basis) > 1 - _MIN_MOBILITY
    pivot = is_immobile.argmin()
    direction = -freedom[pivot] * sum(axis[pivot] * axis for axis in basis)
    direction[pivot] += 1
    return freedom * direction


def _run_landing_phase(
    probs: np.ndarray, row_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Round the remaining probabilities to minimize word count error, breaking ties by row count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    outcomes = np.array(list(itertools.product((0.0, 1.0), repeat=len(undecided))))
    deltas = outcomes - probs[undecided]
    rounded = probs.copy()
    rounded[undecided] = outcomes[
        np.lexsort(
            (
                np.abs(deltas @ row_counts[undecided]),
                np.abs(deltas @ word_counts[undecided]),
            )
        )[0]
    ]
    return rounded


def _run_flight_on_group(piece: pa.Table) -> pa.Table:
    # Process long documents first so that only short ones remain for the landing phase.
    piece = piece.sort_by([("words", "descending"), ("draw", "ascending")])
    probs, row_counts, word_counts, draws = (
        piece[name].to_numpy().astype(float)
        for name in ("chance", "rows", "words", "draw")
    )
    probs = run_flight_phase(probs, row_counts, word_counts, draws)
    if piece["pieces"][0].as_py() == 1:
        probs = _run_landing_phase(probs, row_counts, word_counts)
    return piece.drop_columns(["piece", "draw", "chance"]).append_column(
        "chance", pa.array(probs)
    )


def _sampling_unit() -> Column:
    return F.struct("doc_id", F.xxhash64("source", F.lit(0), "text").alias("digest"))


def _sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    seed: int,
    piece_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's size and the ``copies`` per sampling ``unit`` of identical rows, without shuffling text."""
    if total_share < 0 or max_repeats < 1 or piece_size < 2 * _NUM_CONSTRAINTS:
        raise ValueError(
            "the share cannot be negative, and at least one repeat and pieces of four are needed"
        )
    sizes = materialize(
        docs.select(
            _sampling_unit().alias("unit"), "source", word_count("text").alias("size")
        ),
        "sizes",
    )
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / piece_size).alias("pieces"),
    )
    targets = source_targets(
        sources, weights, total_share, max_repeats
    ).withColumnRenamed("source", "stratum")
    sampling_rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)),
        F.lit(max_repeats),
    )
    undecided_df = (
        sizes.groupBy("unit", "source")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
        .join(targets, F.col("source").eqNullSafe(F.col("stratum")))
        .drop("source")
        .withColumns(
            {
                "certain": F.floor(sampling_rate),
                "chance": sampling_rate - F.floor(sampling_rate),
            }
        )
    )
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided_dfs = []
    for iteration in itertools.count():
        bucket_hash, draw_hash = (
            F.xxhash64("unit", F.lit(seed), F.lit(iteration), F.lit(salt))
            for salt in ("piece", "draw")
        )
        bucketed_df = undecided_df.withColumns(
            {
                "piece": F.pmod(bucket_hash, "pieces"),
                "draw": F.shiftrightunsigned(draw_hash, 11) / 2.0**53,
            }
        )
        updated_df = materialize(
            bucketed_df.groupBy("stratum", "piece").applyInArrow(
                _run_flight_on_group, undecided_df.schema
            ),
            "flight",
        )
        decided_dfs.append(updated_df.filter(is_decided))
        undecided_df = updated_df.filter(~is_decided).withColumn(
            "pieces", F.ceil(F.col("pieces") * _NUM_CONSTRAINTS / piece_size)
        )
        if undecided_df.isEmpty():
            break
    copies = (F.col("certain") + F.col("chance")).cast("int")
    return sizes, reduce(DataFrame.union, decided_dfs).select(
        "unit", "source_size", "target", copies.alias("copies")
    )
