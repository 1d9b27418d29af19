"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 16


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each block at the row where its ``text`` size reaches ``block_bytes``.

    Block boundaries depend only on row order, not on the input batch boundaries.
    """
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct element-wise pairs of two arrays and their counts. Values must be below 2^31."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash with one more item, using the SplitMix64 constants."""
    mixed = hashes * 0x9E3779B97F4A7C15 + items
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert an array column to a matrix with one row per array, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def compress(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Each byte plane is compressed separately, since high bytes vary little."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *parts, stream.flush()])


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` into unsigned 64-bit integers."""
    width = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        numbers[:, position] = plane
    return numbers.view("<u8").ravel()
