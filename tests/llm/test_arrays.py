import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.arrays import compress, decompress, text_blocks
from orderflow.llm.words import TokenizedTexts
from tests.llm.corpus import split_words

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.text("aAbÄä \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=12), min_size=1, max_size=8
)


@fast_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_compression_round_trips(numbers):
    assert decompress(compress(np.array(numbers, np.uint64))).tolist() == numbers


@fast_settings
@given(texts, st.integers(1, 4), st.integers(1, 80))
def test_text_blocks_preserve_rows_and_are_independent_of_batch_size(
    values, batch_size, block_bytes
):
    table = pa.table({"text": values})
    unbatched, batched = (
        [
            block["text"].to_pylist()
            for block in text_blocks(table.to_batches(max_rows), block_bytes)
        ]
        for max_rows in (None, batch_size)
    )
    assert unbatched == batched
    assert sum(unbatched, []) == values


@fast_settings
@given(texts)
def test_word_hashes_match_iff_words_are_equal(values):
    tokenized = TokenizedTexts.read(pa.array(["skipped", *values])[1:])
    words = [word for text in values for word in split_words(text)]
    hashes = tokenized.vocabulary[tokenized.words].tolist()
    assert tokenized.lengths.tolist() == [len(split_words(text)) for text in values]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
