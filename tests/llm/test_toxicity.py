import math
import random
from collections import Counter

import numpy as np
import pytest

from orderflow.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.samples import bag_of, create_dataframe, physical_plan, collect_rows

# Synthetic insults used as test data.
INSULTS = ["grubbler", "snarkwit", "fözzhead"]


def labels(spark, rows):
    return create_dataframe(spark, "doc_id bigint, toxic int", rows)


def random_message(rng, is_toxic, length=60):
    words = random_text(rng, length, 300).split()
    for _ in range(is_toxic * length // 30):
        words[rng.randrange(length)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (doc_id, random_message(rng, doc_id % 6 == 0), int(doc_id % 6 == 0))
        for doc_id in range(300)
    ]


def fit(spark, examples, settings=ToxicitySettings(), partitions=3):
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, text, _ in examples], partitions
    )
    return fit_toxicity(
        docs,
        labels(spark, [(doc_id, toxic) for doc_id, _, toxic in examples]),
        settings,
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples)


def test_classifies_unseen_texts_and_spellings_without_truncation(spark, model):
    rng = random.Random(2)
    clean = [
        *[random_message(rng, False, length) for length in (1, 5, 60, 60, 600, 30_000)],
        *EDGE_CASE_TEXTS,
    ]
    toxic = [random_message(rng, True, length) for length in (30, 60, 60, 600)]
    toxic += [
        "You GRUBBLERS!",
        "snarkwitted fözzheads",
        f"{'w1 ' * 200_000} {' '.join(INSULTS)}",
    ]
    rows = [
        *[(0, text) for text in clean],
        *[(1, text) for text in toxic],
        (1, toxic[0]),
        (None, clean[0]),
    ]
    docs = make_documents(spark, rows)
    scores = score_toxicity(docs, model)
    assert bag_of(scores, "doc_id", "predicted") == Counter(
        (label, label or 0) for label, _ in rows
    )
    assert all(0 < score < 1 for (score,) in collect_rows(scores, "score"))
    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.dtypes == docs.dtypes
    assert bag_of(filtered_docs, "doc_id", "text") == Counter(
        row for row in rows if not row[0]
    )


def test_features_are_scaled_by_log_count_ratios(spark):
    examples = [(1, "ab", 1), (2, "ab c", 1), (3, "c", 0), (4, "d", 0)]
    model = fit(
        spark,
        examples,
        ToxicitySettings(shortest_ngram=3, longest_ngram=3, smoothing=2),
    )
    # Add-one smoothed ratios: " ab" and "ab " 3:1, "b c" 2:1. " c " and " d " do not favour the toxic class.
    assert sorted(model.ratios) == pytest.approx([math.log(odds) for odds in (2, 3, 3)])


def test_polite_text_does_not_mask_toxicity(spark, examples):
    polite_text = "with many thanks and our kindest regards to your whole family"
    model = fit(
        spark,
        [
            (doc_id, text if toxic else f"{text} {polite_text}", toxic)
            for doc_id, text, toxic in examples
        ],
    )
    scores = score_toxicity(
        make_documents(
            spark, [(0, polite_text), (1, f"you {INSULTS[0]} {polite_text}")]
        ),
        model,
    )
    assert sorted(collect_rows(scores, "doc_id", "predicted")) == [(0, 0), (1, 1)]


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    extras = [
        *examples[:50],
        (900, examples[0][1], 0),
        (901, "unlabelled", None),
        (902, "odd", 7),
        (None, "no id", 1),
    ]
    refitted = fit(spark, extras + examples[::-1], partitions=2)
    assert np.array_equal(refitted.buckets, model.buckets) and np.array_equal(
        refitted.weights, model.weights
    )


def test_training_sample_is_capped_per_class(spark):
    examples = [(doc_id, chr(0x4E00 + doc_id), doc_id % 2) for doc_id in range(40)]
    model = fit(spark, examples, ToxicitySettings(examples_per_class=3))
    # Each of the three sampled toxic texts yields one n-gram, whose ratio confirms that the classes are balanced.
    smoothing = model.settings.smoothing
    assert model.ratios == pytest.approx([math.log((2 + smoothing) / smoothing)] * 3)


@pytest.mark.parametrize(
    "known",
    [[], [(1, "kind words", 0), (2, None, 0)]],
    ids=["no rows", "no toxic rows"],
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, known):
    model = fit(spark, known)
    assert collect_rows(
        score_toxicity(make_documents(spark, [(1, INSULTS[0])]), model), "predicted"
    ) == [(0,)]
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_scoring_does_not_shuffle(spark, model, sample_dir):
    assert "Exchange" not in physical_plan(
        drop_toxic(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
