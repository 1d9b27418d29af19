import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderflow.llm.arrays import lengths_to_offsets
from orderflow.llm.counting import BlockedCorpus
from orderflow.llm.words import text_or_empty
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_task_failures,
    split_words,
)
from tests.samples import bag_of, collect_rows


def count_words(docs, max_fan_out):
    """Return the count responses for all blocks and the corpus frequency of each word in each document."""

    def extract_keys(_, tokenized):
        return tokenized.vocabulary[tokenized.words] | 1, np.ones(len(tokenized.words))

    def build_totals_table(block, tokenized, lookup_totals):
        totals = pa.ListArray.from_arrays(
            lengths_to_offsets(tokenized.lengths),
            lookup_totals(extract_keys(block, tokenized)[0]),
        )
        return pa.table({"doc_id": block["doc_id"], "totals": totals})

    corpus = BlockedCorpus(
        docs.select("doc_id", text_or_empty("text").alias("text")), 500, max_fan_out
    )
    responses = corpus.count(extract_keys)
    return responses, corpus.map(
        responses, build_totals_table, "doc_id bigint, totals array<bigint>"
    )


@pytest.mark.parametrize(
    "max_fan_out", [100, 8, 4], ids=["directly", "one relay", "two relays"]
)
def test_totals_are_exact_and_responses_are_bounded_by_fan_out(spark, max_fan_out):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *[f"the {random_text(rng, 60, 400)}" for _ in range(80)],
                *EDGE_CASE_TEXTS,
                "the " * 900,
            ]
        )
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    responses, totals = count_words(
        with_task_failures(make_documents(spark, rows)), max_fan_out
    )
    assert bag_of(totals) == Counter(
        (doc_id, tuple(map(counts.get, split_words(text)))) for doc_id, text in rows
    )
    assert collect_rows(responses.agg(F.sum("marked_total"), F.sum("marked_keys"))) == [
        (counts.total(), len(counts))
    ]
    assert max(bag_of(responses, "block").values()) <= max_fan_out


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_relays_handle_corpus_without_words(spark, rows):
    _, totals = count_words(make_documents(spark, rows), max_fan_out=2)
    assert bag_of(totals) == Counter((doc_id, ()) for doc_id, _ in rows)


def test_rejects_fan_out_below_two(spark):
    with pytest.raises(ValueError, match="fan-out of two"):
        BlockedCorpus(make_documents(spark, []), max_fan_out=1)
