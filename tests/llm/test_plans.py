"""Test the plans on the sample tables against SQL, brute-force references or held-out rows."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderflow.llm import plans, sql
from orderflow.llm.__main__ import main
from orderflow.llm.quantiser import unit_vectors
from orderflow.sources.tables import table_path
from tests.comparison import assert_same_table
from tests.llm.corpus import brute_force_components, split_words
from tests.llm.test_language_model import reference_scores
from tests.llm.test_licenses import license_words
from tests.llm.test_secret_scan import reference_spans
from tests.samples import bag_of, collect_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(sample_dir, "documents")).to_pylist()
    }


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.nearest_neighbours, sql.NEAREST_NEIGHBOURS),
        (plans.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=["nearest neighbours", "near-duplicate documents"],
)
def test_exact_searches_match_reference_sql(spark, sample_dir, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        assert_same_table(
            plan(spark, sample_dir).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_trigram_scores_match_reference_and_beat_unigrams_on_held_out_texts(
    spark, sample_dir, texts
):
    scores = (
        plans.language_model_scores(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    expected = np.array(
        sorted(
            reference_scores(
                texts.items(), lambda doc_id: fold(doc_id, 7) != 2, order=3
            )
        )
    )
    assert scores.assign(held_out=~scores["held_out"]).to_numpy(float)[
        :, :7
    ] == pytest.approx(expected)
    held_out = scores[scores["held_out"]]
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8


def test_url_verdicts_cli_applies_longest_matching_rule(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")])
    verdicts = spark.read.parquet(str(tmp_path / "verdicts"))
    assert (
        verdicts.count() == pq.read_metadata(table_path(sample_dir, "pages")).num_rows
    )
    for row in verdicts.collect():
        host_rules = [
            rule for rule in plans.URL_RULES if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if row.path.startswith(rule.path)
        }
        longest_match = max(matches, key=len, default=None)
        assert (row.rule, row.verdict) == (
            longest_match,
            matches.get(longest_match, row.term_verdict),
        )


def test_license_report_counts_every_base_phrase(spark, sample_dir, texts):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    report = plans.license_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        words = license_words(texts[row.doc_id])
        matches = [
            (start, label)
            for label, phrase in zip(phrases, map(str.split, phrases.values()))
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        positions = [start for start, _ in matches]
        labels = {label for _, label in matches}
        position_range = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert {*phrases, "gpl-3", "all-rights-reserved"} <= {row.labels for row in report}


def test_embedding_groups_match_brute_force(spark, sample_dir):
    table = pq.read_table(table_path(sample_dir, "embeddings")).to_pydict()
    vectors = unit_vectors(np.array(table["embedding"]))
    labels = np.array(table["label"])
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = zip(
        table["vec_id"],
        brute_force_components(table["vec_id"], lambda a, b: adjacency[a, b]),
    )
    expected = Counter(
        (vec_id, degree, root_id, vec_id == root_id)
        for vec_id, (degree, root_id) in components
    )
    assert bag_of(plans.near_duplicate_embeddings(spark, sample_dir)) == expected


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    # The smaller samples hold out only a handful of toxic documents.
    data_dir = str(data_root / "sf0.1")
    scores = plans.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(table_path(data_dir, "labels")), "doc_id"
    )
    predictions = collect_rows(scores, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (fold(doc_id, 5) == 0) for doc_id, held_out, _, _ in predictions
    )
    confusion_matrix = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in predictions if held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_source_mixture_matches_corpus_size_and_approximates_targets(
    spark, sample_dir, texts
):
    mixture = plans.source_mixture(spark, sample_dir).toPandas()
    assert dict(zip(mixture["doc_id"], mixture["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sources = mixture.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(mixture["size"].sum())
    abs_errors = (sources["taken"] - sources["target"]).abs()
    assert (abs_errors <= sources["size"] / 2).all() and (
        abs_errors / sources["target"]
    ).median() < 0.005


def test_packed_piece_checksums_match_token_ids(
    spark, sample_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{plans.TOKENIZER_FILE}")
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, plans.END_ID], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(
        collect_rows(plans.packed_pieces(spark, sample_dir))
    ):
        assert (start, doc_tokens) == (offsets[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        offsets[doc_id] += length
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_secret_report_lists_and_hashes_spans(spark, sample_dir, texts):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert bag_of(plans.secret_report(spark, sample_dir)) == Counter(
        build_expected_row(*row) for row in texts.items()
    )
