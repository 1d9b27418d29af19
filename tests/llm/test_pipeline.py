import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm.tables import SCHEMAS
from orderflow.sources.tables import table_path
from orderflow.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, split_words
from tests.llm.test_toxicity import random_message
from tests.samples import bag_of, create_dataframe, collect_rows


def write_folder(spark, data_dir, **tables):
    for name in ("documents", "labels"):
        create_dataframe(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: random_message(rng, doc_id % 5 == 0) for doc_id in range(300)}
    # The password is a dummy value for this test.
    texts |= {
        300: texts[1],
        301: f"{texts[2]} w1",
        302: f"{random_message(rng, False)} password=soupspoon",
    }
    texts |= {
        303: random_message(rng, False, 5_000),
        **dict(enumerate(EDGE_CASE_TEXTS, 310)),
        None: "no id",
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", "c", "c", None]))
        for doc_id, text in texts.items()
    ]
    data_dir = write_folder(
        spark,
        tmp_path,
        labels=[(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(250)],
    )

    docs = make_documents(spark, [*rows, rows[3]]).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, redacted, mixed = (
        bag_of(result, "doc_id", "text", "source") for result in results[:-1]
    )

    assert non_toxic == Counter(
        row for row in raw.elements() if row[0] not in range(0, 300, 5)
    )
    assert deduplicated == Counter(row for row in non_toxic if row[0] not in (300, 301))
    texts[302] = texts[302].replace("soupspoon", "[SECRET]")
    assert redacted == Counter(
        (doc_id, texts[doc_id], source) for doc_id, _, source in deduplicated
    )
    assert results[3].filter("n_chars <> length(text)").isEmpty()

    assert set(mixed) <= set(redacted) and max(mixed.values()) <= 3
    total_words = sum(len(split_words(text)) for _, text, _ in redacted)
    for source, weight in {"a": 1, "b": 2, "c": 3, None: 1}.items():
        sampled_words = sum(
            len(split_words(text))
            for _, text, doc_source in mixed.elements()
            if doc_source == source
        )
        max_doc_words = max(
            len(split_words(text))
            for _, text, doc_source in redacted
            if doc_source == source
        )
        assert sampled_words == pytest.approx(
            total_words * weight / 7, abs=max_doc_words / 2
        )

    pieces = results[-1]
    assert bag_of(pieces.filter("start = 0"), "doc_id") == bag_of(results[-2], "doc_id")
    assert collect_rows(pieces.agg(F.sum("length"))) == collect_rows(
        pieces.filter("start = 0").agg(F.sum("doc_tokens"))
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    corpus_pipeline.main([write_folder(spark, tmp_path), str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences.isEmpty() and sequences.columns == [
        "sequence_id",
        "ids",
        "n_tokens",
        "offsets",
    ]
