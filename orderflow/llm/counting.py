"""Compute corpus-wide n-gram counts and join them back to the documents that contain them.

The count table is about as large as the corpus, so it is neither broadcast nor pruned, and a
join with one row per word would shuffle many times the input size. Instead:

1. Each block of documents pre-aggregates its n-grams and sends every shard the sorted 64-bit keys
   in that shard's range. Even the most frequent n-gram is sent only once per block.
2. Each shard sums the counts it receives and responds to every block with just the totals, in request order.
3. Each block is cogrouped with its responses, giving it the global count of each of its n-grams.

Blocks have a fixed size and the shard count scales with the corpus, so per-task memory stays bounded.
So does the number of messages per block: when the shard count exceeds the maximum fan-out, blocks send
to relays instead. A relay aggregates one wide key range for a group of blocks, queries the shards in
that range as a block would, and forwards their responses. Relays do not affect the totals.

The documents are read twice and must be partitioned identically both times, as stored tables are;
otherwise the job fails rather than return incorrect counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    ROW_BYTES,
    compress,
    decompress,
    run_starts,
    text_blocks,
)
from orderflow.llm.memory import SMALL_BATCH_CONF, release_memory, iter_releasing_memory
from orderflow.llm.words import TokenizedTexts
from orderflow.workspace import materialize, session_conf, shuffle_partitions

BLOCK_BYTES = 6 << 20
# Gives about 100 keys per message. Supports a 50 GB corpus without relays, and 400 TB with one relay level.
MAX_FAN_OUT = 8192

# The requests are by far the largest shuffle. Let Spark clean it up once the responses are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_REQUEST_SCHEMA = "block string, shard int, gaps binary, counts binary"
_RESPONSE_SCHEMA = (
    "block string, shard int, totals binary, marked_total bigint, marked_keys bigint"
)
_TOKENIZED_BLOCK_SCHEMA = (
    "block string, rows binary, vocabulary binary, words binary, lengths binary"
)

KeyExtractor = Callable[[pa.RecordBatch, TokenizedTexts], tuple[np.ndarray, np.ndarray]]
TotalsLookup = Callable[[np.ndarray], np.ndarray]


class BlockedCorpus:
    """A corpus split into blocks of about ``block_bytes``. ``docs`` has a non-null ``text`` and a few small columns.

    No block or relay sends more than ``max_fan_out`` messages. Both settings affect only the execution plan.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ):
        if block_bytes < 1 or max_fan_out < 2:
            raise ValueError(
                "a block needs a positive size, and a fan-out of two at least"
            )
        self.size_bytes = (
            docs.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        self._block_bytes = block_bytes
        self._tasks = shuffle_partitions(docs.sparkSession)
        num_shards = self._tasks * max(
            1, math.ceil(self.size_bytes / block_bytes / self._tasks)
        )
        self._hops = next(
            hops for hops in itertools.count(1) if max_fan_out**hops >= num_shards
        )
        self._fan_out = min(max_fan_out, math.ceil(num_shards ** (1 / self._hops)))
        # Sort deterministically so that a retried task produces the same blocks.
        self._docs = docs.sortWithinPartitions(*docs.drop("text").columns, "text")

    def count(self, extract_keys: KeyExtractor) -> DataFrame:
        """Return the materialized responses for all blocks. ``extract_keys`` returns a block's keys and counts.

        Odd keys are treated as marked: across all responses, ``marked_total`` sums to their total count,
        and ``marked_keys`` to the number of marked keys with a nonzero count.
        """
        block_bytes = self._block_bytes
        num_shards = self._fan_out

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, rows, tokenized in _read_blocks(batches, block_bytes):
                yield _build_requests(
                    block_id, *extract_keys(rows, tokenized), num_shards
                )

        with session_conf(
            self._docs.sparkSession, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            return self._deliver(
                self._docs.mapInArrow(emit_requests, _REQUEST_SCHEMA), hop=1
            )

    def map(
        self,
        responses: DataFrame,
        func: Callable[[pa.RecordBatch, TokenizedTexts, TotalsLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block. Its last argument looks up totals and takes all the block's keys at once."""
        block_bytes = self._block_bytes

        def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _read_blocks(batches, block_bytes):
                yield _serialize_block(*block)

        def process_block(serialized_blocks: pa.Table, replies: pa.Table) -> pa.Table:
            totals = _decode_totals(replies)

            def lookup_totals(keys: np.ndarray) -> np.ndarray:
                distinct_keys, inverse = np.unique(keys, return_inverse=True)
                _require_same_blocks(len(distinct_keys) == len(totals))
                return totals[inverse]

            _require_same_blocks(len(serialized_blocks) == 1)
            result = func(
                *_deserialize_block(serialized_blocks.to_pylist()[0]), lookup_totals
            )
            release_memory()
            return result

        serialized_blocks = self._docs.mapInArrow(emit_blocks, _TOKENIZED_BLOCK_SCHEMA)
        return (
            serialized_blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _deliver(self, requests: DataFrame, hop: int) -> DataFrame:
        """Route ``requests`` to the shards and return the materialized responses. Each hop narrows the key ranges."""
        if hop == self._hops:
            by_shard = requests.repartitionById(self._tasks, "shard").groupBy("shard")
            return materialize(
                by_shard.applyInArrow(_answer_requests, _RESPONSE_SCHEMA), "totals"
            )
        num_groups = self._fan_out ** (self._hops - hop)
        num_subranges = self._fan_out ** (hop + 1)

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            keys, counts, _ = _sum_counts_by_key(relay_requests)
            return pa.table(
                _build_requests(
                    relay_requests["relay"][0].as_py(), keys, counts, num_subranges
                )
            )

        relay_id = F.concat_ws(
            "-", F.pmod(F.xxhash64("block"), F.lit(num_groups)), "shard"
        )
        by_relay = materialize(
            requests.withColumn("relay", relay_id), "requests"
        ).groupBy("relay")
        responses = self._deliver(
            by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
        ).groupBy("block")
        return materialize(
            by_relay.cogroup(responses).applyInArrow(
                _relay_responses, _RESPONSE_SCHEMA
            ),
            "totals",
        )


def _read_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[str, pa.RecordBatch, TokenizedTexts]]:
    for block_index, block in enumerate(
        iter_releasing_memory(text_blocks(batches, block_bytes))
    ):
        tokenized = TokenizedTexts.read(block["text"])
        digest = xxhash.xxh3_64_hexdigest(
            tokenized.vocabulary[tokenized.words],
            seed=xxhash.xxh3_64_intdigest(tokenized.lengths),
        )
        yield f"{TaskContext.get().partitionId()}-{block_index}-{digest}", block.drop_columns(
            "text"
        ), tokenized


def _build_requests(
    block_id: str, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, counts).astype(np.int64)
    shard_ids = (keys >> 32) * num_shards >> 32
    starts = run_starts(shard_ids)
    ranges = [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(keys)])
    ]
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(ranges)),
            "shard": shard_ids[starts].astype(np.int32),
            "gaps": pa.array(
                [
                    compress(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in ranges
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress(counts[part]) for part in ranges], pa.binary()
            ),
        }
    )


def _sum_counts_by_key(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(decompress(deltas.as_py())) for deltas in requests["gaps"]
    ]
    keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.concatenate([decompress(part.as_py()) for part in requests["counts"]])
    request_indices = np.split(
        inverse, np.cumsum([len(part) for part in request_keys])[:-1]
    )
    return keys, np.bincount(inverse, counts).astype(np.int64), request_indices


def _answer_requests(requests: pa.Table) -> pa.Table:
    keys, totals, request_indices = _sum_counts_by_key(requests)
    marked = totals[keys & 1 == 1]
    return _build_responses(
        requests,
        (totals[idx] for idx in request_indices),
        marked.sum(),
        np.count_nonzero(marked),
    )


def _relay_responses(requests: pa.Table, replies: pa.Table) -> pa.Table:
    _, _, request_indices = _sum_counts_by_key(requests)
    totals = _decode_totals(replies)
    marked_total, marked_keys = (
        replies[name].to_numpy().sum() for name in ("marked_total", "marked_keys")
    )
    return _build_responses(
        requests, (totals[idx] for idx in request_indices), marked_total, marked_keys
    )


def _build_responses(
    requests: pa.Table,
    totals: Iterable[np.ndarray],
    marked_total: int,
    marked_keys: int,
) -> pa.Table:
    """Build one response per request. Only the first includes the marked-key statistics, to avoid double counting."""
    is_first = (np.arange(len(requests)) == 0).astype(np.int64)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "totals": pa.array(map(compress, totals), pa.binary()),
            "marked_total": is_first * marked_total,
            "marked_keys": is_first * marked_keys,
        }
    )


def _decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode the totals for all keys requested by one block or relay, in key order."""
    parts = [
        decompress(part) for part in replies.sort_by("shard")["totals"].to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)


def _serialize_block(
    block_id: str, rows: pa.RecordBatch, tokenized: TokenizedTexts
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    message = {
        "block": block_id,
        "rows": sink.getvalue().to_pybytes(),
        "vocabulary": compress(tokenized.vocabulary),
        "words": compress(tokenized.words),
        "lengths": compress(tokenized.lengths),
    }
    return pa.RecordBatch.from_pylist([message])


def _deserialize_block(message: dict) -> tuple[pa.RecordBatch, TokenizedTexts]:
    words, lengths = (
        decompress(message[name]).view(np.int64) for name in ("words", "lengths")
    )
    rows = pa.ipc.open_stream(message["rows"]).read_next_batch()
    return rows, TokenizedTexts(decompress(message["vocabulary"]), words, lengths)


def _require_same_blocks(blocks_match: bool) -> None:
    if not blocks_match:
        raise RuntimeError(
            "the documents differed between two reads; write them to a table first"
        )
