import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm.language_model import Smoothing, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_task_failures,
    split_words,
)
from tests.samples import collect_rows

COLUMNS = (
    "doc_id",
    "trained",
    "n_tokens",
    "n_known",
    "train_tokens",
    "unigram_score",
    "score",
)
START, END = "<start of text>", "<end of text>"


def reference_scores(rows, is_training_doc, order, smoothing=Smoothing()):
    """Yield expected scores from the n-gram model's recursive definition, without using an automaton."""
    counts = Counter()
    for doc_id, text in rows:
        tokens = (START, *split_words(text), END) if is_training_doc(doc_id) else ()
        counts.update(
            tokens[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    train_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (train_tokens + len(unigram_counts) + 1)
        context_count = counts[ngram[:-1]]
        backoff_mass = (
            smoothing.strength * context_count**smoothing.growth if context_count else 1
        )
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    for doc_id, text in rows:
        tokens = (START, *split_words(text), END)
        ngrams = [
            tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)
        ]
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        num_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        yield doc_id, is_training_doc(doc_id), len(
            ngrams
        ), num_known, train_tokens, *scores


def assert_same_scores(result, expected):
    def sort_key(row):
        return str(row[:5]), round(row[-1], 6)

    for actual_row, expected_row in zip(
        sorted(collect_rows(result, *COLUMNS), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    ):
        assert actual_row == (*expected_row[:5], *map(pytest.approx, expected_row[5:]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randrange(300), rng.choice([3, 12, 400]))
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "W1 w1 W2",
        "the " * 3_000,
        random_text(rng, 6_000, 30),
    ]
    return [*enumerate(texts), (1, texts[1]), (2, "same id"), (None, texts[4])]


@pytest.mark.parametrize(
    ("order", "block_bytes"),
    [(1, 10**6), (2, 9_000), (3, 10**6), (3, 2_000), (5, 9_000)],
)
def test_scores_match_reference_for_any_block_size(spark, rows, order, block_bytes):
    scores = score_documents(
        make_documents(spark, rows),
        F.col("doc_id") % 4 > 0,
        order,
        block_bytes=block_bytes,
    )
    assert_same_scores(
        scores,
        reference_scores(rows, lambda doc_id: bool(doc_id and doc_id % 4), order),
    )


def test_scores_match_reference_despite_task_failures(spark, rows):
    scores = score_documents(
        with_task_failures(make_documents(spark, rows)), block_bytes=9_000
    )
    assert_same_scores(scores, reference_scores(rows, lambda _: True, 3))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "a b"), (2, "")]],
    ids=["no rows", "no words", "two texts"],
)
@pytest.mark.parametrize("trains", [True, False])
def test_handles_empty_or_minimal_training_data(spark, rows, trains):
    assert_same_scores(
        score_documents(make_documents(spark, rows), F.lit(trains)),
        reference_scores(rows, lambda _: trains, 3),
    )


def test_word_order_affects_held_out_perplexity(spark):
    rows = [
        *[(0, "the cook warms the soup")] * 30,
        (1, "the cook warms the soup"),
        (2, "soup the the warms cook"),
    ]
    scores = (
        score_documents(make_documents(spark, rows), F.col("doc_id") == 0)
        .filter("doc_id > 0")
        .orderBy("doc_id")
    )
    fluent, permuted = scores.collect()
    assert fluent.unigram_score == pytest.approx(permuted.unigram_score)
    assert fluent.perplexity < permuted.perplexity / 3
