import json
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderflow.llm import packing, tokens
from orderflow.llm.packing import (
    PackingSettings,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from orderflow.operators.zipping import zip_rows
from orderflow.workspace import materialize, session_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_task_failures,
)
from tests.samples import bag_of, create_dataframe, collect_rows
from tests.work import measured

LENGTH = 64
FRAGMENTS = [*"aB7.'é語🥟  \n\n\t\r\x1c\x7f\x85\xa0 　", "'s", "<|endoftext|>"]

fast_settings = hypothesis_settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def settings(tokenizer_dir):
    return PackingSettings(
        f"{tokenizer_dir}/byte_bpe_50k.json",
        end_id=1,
        sequence_length=LENGTH,
        sequences_per_task=7,
    )


@pytest.fixture(scope="module")
def tokenizer(settings):
    return Tokenizer.from_file(settings.tokenizer_path)


@pytest.fixture(scope="module")
def token_bytes(tokenizer):
    return tokens._token_byte_lengths(json.loads(tokenizer.to_str()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *[random_text(rng, rng.randrange(50)) for _ in range(100)],
        *EDGE_CASE_TEXTS,
        random_text(rng, 3_000),
    ]
    sources = ["busy"] * 4 + ["news", "news", "rare", None]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "no id", "news")]


@pytest.fixture(scope="module")
def pieces(spark, rows, settings):
    return pack_documents(make_documents(spark, rows), settings)


def ids_in(data):
    return np.frombuffer(data, "<u4").tolist()


def tokens_by_sequence(pieces):
    sequences = defaultdict(Counter)
    for sequence_id, source, length in collect_rows(
        pieces, "sequence_id", "source", "length"
    ):
        sequences[sequence_id][source] += length
    return [sequences[i] for i in range(len(sequences))]


def test_every_token_appears_in_exactly_one_piece(rows, pieces, tokenizer):
    expected, actual = Counter(), Counter()
    for doc_id, text, source in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, source, len(token_ids), *entry) for entry in enumerate(token_ids)
        )
    for piece in pieces.collect():
        assert piece.length == len(ids_in(piece.ids)) > 0
        indexed_tokens = enumerate(ids_in(piece.ids), piece.start)
        actual.update(
            (piece.doc_id, piece.source, piece.doc_tokens, *entry)
            for entry in indexed_tokens
        )
    assert actual == expected
    assert max(bag_of(pieces, "doc_id", "copy", "start").values()) == 1


def test_pieces_fill_sequences_without_gaps(pieces):
    position = 0
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert (
            divmod(position, LENGTH) == (sequence_id, offset)
            and offset + length <= LENGTH
        )
        position += length


def test_source_proportions_hold_per_sequence_and_cumulatively(pieces):
    sequences = tokens_by_sequence(pieces)
    totals = sum(sequences, Counter())
    cumulative = Counter()
    for sequence in sequences:
        cumulative += sequence
        for source, total in totals.items():
            # A queue's deficit is under one token, and its surplus is at most the sum of the other deficits.
            assert (
                -1
                < cumulative[source] - cumulative.total() * total / totals.total()
                < len(totals) - 1
            )
            assert abs(
                sequence[source] - sequence.total() * total / totals.total()
            ) < len(totals)


@pytest.mark.usefixtures("as_if_large")
def test_parallel_packing_matches_single_pass_despite_task_failures(
    spark, rows, settings, pieces
):
    docs = with_task_failures(make_documents(spark, rows[::-1], partitions=2))
    assert bag_of(
        pack_documents(docs, replace(settings, sequences_per_task=1_000))
    ) == bag_of(pieces)


@pytest.mark.usefixtures("as_if_large")
def test_token_ids_are_not_shuffled(spark, settings):
    rng = random.Random(2)
    texts = [rng.randbytes(5_000).hex(" ", 3) for _ in range(40)]
    docs = materialize(make_documents(spark, enumerate(texts)), "documents")
    with measured(spark) as metrics:
        packed = collect_rows(
            pack_documents(docs, replace(settings, sequence_length=2048)), "ids"
        )
    assert 0 < metrics.shuffled_bytes < sum(len(ids) for (ids,) in packed) / 10


def test_pieces_are_independent_of_token_file_splits(spark, rows, settings, pieces):
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "parquet.block.row.count.limit": "10",
    }
    with session_conf(spark, small_splits_conf):
        packed = pack_documents(make_documents(spark, rows, partitions=2), settings)
    assert bag_of(packed) == bag_of(pieces)


def test_raises_when_slices_are_misaligned_with_documents(spark, settings, monkeypatch):
    monkeypatch.setattr(
        packing,
        "zip_rows",
        lambda left, right: zip_rows(left.sortWithinPartitions("doc_id"), right),
    )
    docs = make_documents(spark, [(2, "warm soup and tea"), (1, "rice")], partitions=1)
    with pytest.raises(Exception, match="does not line up"):
        pack_documents(
            docs.sortWithinPartitions("doc_id", ascending=False), settings
        ).collect()


def test_custom_weights_apply_until_source_is_exhausted_and_small_sources_share_a_queue(
    spark, settings
):
    sizes = {"large": 499, "favoured": 95, "small": 20, "tiny": 10}
    docs = make_documents(
        spark,
        [
            (doc_id, " a" * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    weighted_settings = replace(
        settings,
        weights={"large": 2, "favoured": 4, "small": 1, "tiny": 1},
        max_queues=2,
    )
    sequences = tokens_by_sequence(pack_documents(docs, weighted_settings))
    tokens_per_queue = [
        (sequence["large"], sequence["favoured"], sequence["small"] + sequence["tiny"])
        for sequence in sequences
    ]
    assert tokens_per_queue == [
        (16, 32, 16),
        (16, 32, 16),
        (32, 32, 0),
        *[(64, 0, 0)] * 6,
        (52, 0, 0),
    ]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    slices = [
        (0, 4, [5, 6]),
        (0, 0, [1, 2, 3, 4]),
        (1, 0, [7, 8, 70_000]),
        (2, 0, [1, 2, 3, 4]),
    ]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in slices
    ]
    pieces = create_dataframe(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    sequences = (
        assemble_sequences(pieces, sequence_length=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (ids_in(sequence.ids), sequence.n_tokens, sequence.offsets)
        for sequence in sequences
    ] == [
        ([1, 2, 3, 4, 5, 6], 6, [0, 4]),
        ([7, 8, 70_000, 9, 9, 9], 3, [0]),
        ([1, 2, 3, 4], 4, [0]),
    ]


def test_empty_input_returns_no_rows(spark, settings):
    assert pack_documents(make_documents(spark, []), settings).isEmpty()


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(1, 50)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_round_robin_bulk_serve_matches_incremental_serve(queues, capacity):
    sizes, weights = zip(*sorted(queues, key=lambda queue: queue[0] / queue[1]))
    round_robin = DeficitRoundRobin(sizes, weights)
    served = np.zeros(len(sizes), int)
    for rounds in range(1, sum(sizes) // capacity + 3):
        served += round_robin.serve(capacity)
        assert served.tolist() == DeficitRoundRobin(sizes, weights).serve(
            rounds * capacity
        )
        assert served.sum() == min(rounds * capacity, sum(sizes))


@fast_settings
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encoding_by_words_equals_encoding_whole_texts(tokenizer, token_bytes, texts):
    encoded = tokens._encode_by_words(tokenizer, pa.array(texts), token_bytes)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_in, encoded.to_pylist())) == expected


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = ["Warm  soup,\ncold tea", ""]
    encoded = (
        make_documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(tokens.token_ids("text", path))
    )
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids_in(data) for (data,) in collect_rows(encoded)] == expected
