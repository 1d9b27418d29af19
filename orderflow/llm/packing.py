"""Pack documents into training sequences that each contain the sources in their target proportions.

Each source is a token queue, and each sequence is one round of deficit round-robin: every queue in
turn is credited its share of the remaining capacity, emits as many whole tokens as its credit
covers, and carries the remainder to the next sequence. Credit uses integer arithmetic, so serving n
sequences at once leaves the same deficits as serving them one by one. Each task uses this to
fast-forward to where the previous task ends, so the result matches a single pass over the corpus.

The schedule is computed from document lengths alone and sent to the tasks that read the materialized
token ids, so the ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import lengths_to_offsets
from orderflow.llm.memory import BATCH_BYTES_SETTING
from orderflow.llm.tokens import ID_BYTES, id_bytes, token_ids
from orderflow.operators.ordered import running_sum, apply_windows_in_blocks
from orderflow.operators.zipping import partition_count, stable_splits, zip_rows
from orderflow.workspace import materialize, session_conf, shuffle_partitions

_WEIGHT_STEPS = 10**9
_TOKENIZING_CONF = {
    # Tokenizing a batch takes about ten times its size in memory.
    BATCH_BYTES_SETTING: "7m",
    # Half the bytes of a token id are zero, which only a codec with entropy coding can exploit.
    "spark.sql.parquet.compression.codec": "zstd",
}
_CUT_SCHEMA = (
    "split int, row bigint, copy bigint, "
    "cuts array<struct<start: bigint, length: bigint, sequence_id: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    ``weights`` sets each source's target share of a sequence. It defaults to the corpus proportions,
    so no source is exhausted early. With explicit weights, an exhausted source's capacity goes to the
    others, and sources without a weight are packed last. The ``max_queues`` largest sources each get
    their own queue, and the rest share one. ``sequences_per_task`` affects only the execution plan.
    """

    tokenizer_path: str
    end_id: int
    sequence_length: int = 2048
    weights: Mapping[str | None, float] | None = None
    seed: int = 0
    max_queues: int = 256
    sequences_per_task: int = 512


class DeficitRoundRobin:
    """Deficit round-robin scheduler over queues of the given sizes, which must be listed in order of exhaustion."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[int]):
        self._left = list(sizes)
        self._weights = weights
        self._deficits = [0] * len(sizes)

    def serve(self, capacity: int) -> list[int]:
        """Dequeue ``capacity`` tokens and return the count per queue. Serves fewer only if all queues are exhausted."""
        allocations = []
        remaining_weight = sum(self._weights)
        for queue, weight in enumerate(self._weights):
            quota, self._deficits[queue] = divmod(
                self._deficits[queue] + capacity * weight, remaining_weight
            )
            tokens = min(quota, self._left[queue])
            self._left[queue] -= tokens
            capacity -= tokens
            remaining_weight -= weight
            allocations.append(tokens)
        return allocations


def pack_documents(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Split the rows of ``docs`` (``doc_id``, ``source``, ``text``) into pieces and assign them to sequences.

    Each document is tokenized and terminated with the end id, and every token belongs to exactly one
    piece. Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``copy``, ``start`` (in the
    document), ``length``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit integers). All sequences but the last are full. Documents within a source are shuffled using
    the seed, independently of row order and partitioning in ``docs``. Other columns are ignored.

    Null or empty texts produce only the end id, and long texts span multiple sequences. A null source is
    treated as an ordinary source, and null document ids are preserved. Duplicate rows are packed at
    independent positions and numbered from 1 in ``copy``. Empty input produces empty output.
    """
    if (
        min(settings.sequence_length, settings.max_queues, settings.sequences_per_task)
        < 1
    ):
        raise ValueError(
            "the sequence length, the queues and the sequences per task must be positive"
        )
    location_columns = {
        "split": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    tokenized_df = _tokenize(docs, settings).withColumns(location_columns)
    queue, sizes, weights = _assign_queues(tokenized_df, settings)
    with stable_splits(docs.sparkSession):
        queued_df = _with_queue_positions(
            tokenized_df.select(
                *location_columns, "digest", "doc_tokens", queue.alias("queue")
            ),
            settings.seed,
        )
        scheduled_df = _with_cuts(
            tokenized_df, _schedule_cuts(queued_df, sizes, weights, settings)
        )
    ids = F.substring(
        "ids",
        (F.col("start") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return scheduled_df.select(
        "doc_id", "source", "doc_tokens", "copy", F.inline("cuts"), "ids"
    ).withColumn("ids", ids)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(ids, sequence_length * ID_BYTES, id_bytes(pad_id))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.when(F.bit_count("n_tokens") == 1, ids)
            .otherwise(padded_ids)
            .alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Tokenize the documents, append the end id and materialize the result."""
    ids = F.concat(
        token_ids("text", settings.tokenizer_path), id_bytes(settings.end_id)
    )
    tokenized_df = (
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("doc_id", "source", F.lit(0), "text").alias("digest"),
            "text",
        )
        .withColumn("ids", ids)
        .drop("text")
        .withColumn("doc_tokens", (F.octet_length("ids") / ID_BYTES).cast("bigint"))
    )
    with session_conf(docs.sparkSession, _TOKENIZING_CONF):
        return materialize(tokenized_df, "tokens")


def _assign_queues(
    tokenized_df: DataFrame, settings: PackingSettings
) -> tuple[Column, list[int], list[int]]:
    """Return the queue id column and each queue's size and integer weight, numbered in order of exhaustion."""
    top_sources = (
        tokenized_df.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(F.desc("tokens"), "source")
        .limit(settings.max_queues)
        .collect()
    )
    sources = [row.source for row in top_sources]
    sizes = [row.tokens for row in top_sources]
    sizes.append((tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(sizes))
    weights = sizes
    if settings.weights:
        shares = [settings.weights.get(source, 0) for source in sources]
        shares.append(sum(settings.weights.values()) - sum(shares))
        weights = [
            round(_WEIGHT_STEPS * share / (max(shares) or 1)) for share in shares
        ]
    weights = [max(weight, 1) for weight in weights]

    order = sorted(
        range(len(sizes)),
        key=lambda queue: (Fraction(sizes[queue], weights[queue]), sizes[queue]),
    )
    dedicated_queues = [
        F.when(F.col("source").eqNullSafe(source), order.index(queue))
        for queue, source in enumerate(sources)
    ]
    shared_queue = F.lit(order.index(len(sources)))
    return (
        F.coalesce(*dedicated_queues, shared_queue),
        [sizes[queue] for queue in order],
        [weights[queue] for queue in order],
    )


def _with_queue_positions(documents: DataFrame, seed: int) -> DataFrame:
    """Add the ``position`` of each document's first token in its queue. A queue need not fit in a single task."""
    numbered_df = apply_windows_in_blocks(
        documents, ["digest"], ["row"], {"copy": running_sum(F.lit(1))}
    )
    sort_keys = [F.xxhash64("digest", "copy", F.lit(seed)), "digest", "copy"]
    cumulative_df = apply_windows_in_blocks(
        numbered_df, ["queue"], sort_keys, {"end": running_sum(F.col("doc_tokens"))}
    )
    return cumulative_df.withColumn(
        "position", F.col("end") - F.col("doc_tokens")
    ).drop("digest", "end")


def _schedule_cuts(
    queued_df: DataFrame,
    sizes: list[int],
    weights: list[int],
    settings: PackingSettings,
) -> DataFrame:
    """Compute the ``cuts`` of each ``row`` for every batch of consecutive sequences (``stretch``) it overlaps.

    Each batch is scheduled by a single task from the rows that overlap it.
    """
    tokens_per_batch = settings.sequences_per_task * settings.sequence_length
    num_batches = sum(sizes) // tokens_per_batch + 1

    @F.arrow_udf("bigint")
    def find_batch(queues: pa.Array, positions: pa.Array) -> pa.Array:
        """Binary search for the last batch that starts at or before each queue position."""
        batch_ids = np.zeros(len(queues), np.int64)
        for bit in reversed(range(num_batches.bit_length())):
            candidates, inverse = np.unique(batch_ids | 1 << bit, return_inverse=True)
            served = np.array(
                [
                    DeficitRoundRobin(sizes, weights).serve(
                        candidate * tokens_per_batch
                    )
                    for candidate in candidates.tolist()
                ]
            )
            batch_ids = np.where(
                served[inverse, queues.to_numpy()] <= positions.to_numpy(),
                candidates[inverse],
                batch_ids,
            )
        return pa.array(batch_ids)

    def schedule_batch(documents: pa.Table) -> pa.Table:
        batch_id = documents["stretch"][0].as_py()
        scheduler = DeficitRoundRobin(sizes, weights)
        queue_offsets = np.array(scheduler.serve(batch_id * tokens_per_batch))
        allocations = np.array(
            [
                scheduler.serve(settings.sequence_length)
                for _ in range(settings.sequences_per_task)
            ]
        )
        return _cut_documents(
            documents,
            queue_offsets,
            allocations,
            first_sequence=batch_id * settings.sequences_per_task,
        )

    last_position = F.col("position") + F.col("doc_tokens") - 1
    batch_range = F.sequence(
        find_batch("queue", "position"), find_batch("queue", last_position)
    )
    # A batch expands few input rows into many. Coalescing by input size would put too many batches in one task.
    num_partitions = min(num_batches, shuffle_partitions(queued_df.sparkSession))
    partitioned_df = queued_df.withColumn(
        "stretch", F.explode(batch_range.cast("array<int>"))
    ).repartitionById(num_partitions, "stretch")
    return partitioned_df.groupBy("stretch").applyInArrow(schedule_batch, _CUT_SCHEMA)


def _cut_documents(
    documents: pa.Table,
    queue_offsets: np.ndarray,
    allocations: np.ndarray,
    first_sequence: int,
) -> pa.Table:
    """Split documents at allocation boundaries. ``allocations`` holds the token count per sequence and queue."""
    documents = documents.sort_by([("queue", "ascending"), ("position", "ascending")])
    queue = documents["queue"].to_numpy()
    # Concatenate the allocations of all queues in this batch so that a single search covers every queue.
    allocation_starts = lengths_to_offsets(allocations.T.ravel())
    queue_starts = allocation_starts[:: len(allocations)][queue]
    unclipped_starts = (
        queue_starts + documents["position"].to_numpy() - queue_offsets[queue]
    )
    document_starts = np.maximum(unclipped_starts, queue_starts)
    bounds = np.union1d(allocation_starts, document_starts)
    starts = bounds[:-1]
    document_index = np.searchsorted(document_starts, starts, side="right") - 1
    allocation_index = np.searchsorted(allocation_starts, starts, side="right") - 1
    sequence_offsets = (allocations.cumsum(axis=1) - allocations).T.ravel()
    cuts = pa.record_batch(
        {
            "start": starts - unclipped_starts[document_index],
            "length": np.diff(bounds),
            "sequence_id": first_sequence + allocation_index % len(allocations),
            "offset": sequence_offsets[allocation_index]
            + starts
            - allocation_starts[allocation_index],
        }
    )
    list_offsets = lengths_to_offsets(
        np.bincount(document_index, minlength=len(documents))
    )
    cuts_per_document = pa.ListArray.from_arrays(list_offsets, cuts.to_struct_array())
    return documents.select(["split", "row", "copy"]).append_column(
        "cuts", cuts_per_document
    )


def _with_cuts(tokenized_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Add ``copy`` and ``cuts`` to each document by co-partitioning the schedule on ``split`` and zipping rows.

    A join would shuffle and sort the token ids, which are larger than the texts. Every document has at
    least one token, and therefore at least one cut, so the two sides align row for row.
    """
    tokens_df = tokenized_df.select("doc_id", "source", "doc_tokens", "ids")
    cuts_df = (
        schedule_df.repartitionById(max(partition_count(tokens_df), 1), "split")
        .groupBy("split", "row", "copy")
        .agg(F.flatten(F.collect_list("cuts")).alias("cuts"))
        .sortWithinPartitions("row")
    )
    scheduled_tokens = F.aggregate(
        "cuts.length", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    alignment_check = F.assert_true(
        scheduled_tokens == F.col("doc_tokens"),
        "the schedule does not line up with the stored documents",
    )
    return zip_rows(tokens_df, cuts_df.select("copy", "cuts")).filter(
        alignment_check.isNull()
    )
