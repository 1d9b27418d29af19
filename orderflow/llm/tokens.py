"""Encode text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.arrays import lengths_to_offsets, text_blocks
from orderflow.llm.memory import release_memory, iter_releasing_memory
from orderflow.llm.words import text_or_empty

ID_BYTES = 4

_WORD_BLOCK_BYTES = 20 << 20
_ENCODE_BYTES = 1 << 15
_WORDS_PER_RUN = 100
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Encode the full text as little-endian uint32 ids without adding special tokens. Null is treated as empty.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the machine that submits the job.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode = (
        partial(_encode_by_words, token_bytes=_token_byte_lengths(config))
        if _is_byte_level(config)
        else _encode
    )
    config_json = json.dumps(config | {"truncation": None, "padding": None})

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(config_json)
        for texts in iter_releasing_memory(batches):
            yield _concat_binary_arrays(
                [
                    encode(tokenizer, block)
                    for block in _split_into_blocks(texts, _WORD_BLOCK_BYTES)
                ]
            )
        del tokenizer
        release_memory()

    return tokenize(text_or_empty(text))


def id_bytes(token_id: int) -> Column:
    """Return a token id as a binary literal in the format used by :func:`token_ids`."""
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))


def _is_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is byte-level and encodes each word, with its leading space, independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = []
    for block in _split_into_blocks(texts, _ENCODE_BYTES):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), "<u4")
        chunks.append(
            _slice_by_offsets(
                pa.py_buffer(flat_ids),
                lengths_to_offsets(list(map(len, ids))) * ID_BYTES,
                pa.binary(),
            )
        )
    return _concat_binary_arrays(chunks)


def _encode_by_words(
    tokenizer: Tokenizer, texts: pa.Array, token_bytes: np.ndarray
) -> pa.Array:
    """Return the same ids as :func:`_encode`, tokenizing each distinct word only once."""
    texts = texts.cast(pa.string())
    is_boundary = _token_boundaries(texts)
    is_boundary[_offsets(texts)] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pc.dictionary_encode(
        _slice_by_offsets(texts.buffers()[2], boundaries, pa.string())
    )
    ids = _encode_in_runs(tokenizer, words.dictionary, token_bytes).take(words.indices)
    return _slice_by_offsets(
        ids.buffers()[2],
        _offsets(ids)[np.searchsorted(boundaries, _offsets(texts))],
        pa.binary(),
    )


def _encode_in_runs(
    tokenizer: Tokenizer, words: pa.Array, token_bytes: np.ndarray
) -> pa.Array:
    """Encode runs of concatenated words, then split the ids by word, since per-word call overhead would dominate."""
    starts = _offsets(words)
    is_run_start = ~_token_boundaries(words)[starts]
    is_run_start[::_WORDS_PER_RUN] = True
    encoded_runs = _encode(
        tokenizer,
        _slice_by_offsets(words.buffers()[2], starts[is_run_start], pa.string()),
    )
    ids = _data_buffer(encoded_runs).view("<u4")
    return _slice_by_offsets(
        encoded_runs.buffers()[2],
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), starts) * ID_BYTES,
        pa.binary(),
    )


def _token_boundaries(texts: pa.Array) -> np.ndarray:
    """Return a mask of byte offsets no token spans: a space before a visible character, or a newline after one."""
    data = _data_buffer(texts)
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[data[1:]]
    is_boundary[1:-1] |= (data[1:] == ord("\n")) & (data[:-1].view(np.int8) > ord(" "))
    return is_boundary


def _split_into_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    return (
        block["text"]
        for block in text_blocks([pa.record_batch({"text": texts})], block_bytes)
    )


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32)[
        values.offset : values.offset + len(values) + 1
    ]


def _data_buffer(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[2], np.uint8)[: _offsets(values)[-1]]


def _slice_by_offsets(
    data: pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an array from the bytes between consecutive ``offsets`` without copying ``data``."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def _concat_binary_arrays(arrays: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.binary()), *arrays])
