"""Text normalisation to valid Unicode, and tokenization on ASCII whitespace."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened tokens of a batch of texts, with ASCII letters lowercased.

    ``words`` indexes ``vocabulary``, which holds a 64-bit hash of each distinct token. ``lengths``
    holds the token count of each text.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = pc.dictionary_encode(token_lists.flatten())
        unique_tokens = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        indices = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = indices != pc.index(encoded.dictionary, "").as_py()
        return cls(
            vocabulary=np.fromiter(
                map(xxhash.xxh3_64_intdigest, unique_tokens),
                np.uint64,
                len(unique_tokens),
            ),
            words=indices[is_word],
            lengths=np.bincount(
                pc.list_parent_indices(token_lists).to_numpy()[is_word],
                minlength=len(texts),
            ),
        )
