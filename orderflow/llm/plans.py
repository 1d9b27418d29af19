"""Entry points that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.embedding_dedup import cluster_by_cosine
from orderflow.llm.jaccard_join import cluster_by_jaccard
from orderflow.llm.language_model import score_documents
from orderflow.llm.license_templates import TEMPLATES
from orderflow.llm.licenses import scan_licenses
from orderflow.llm.mixing import plan_mixture
from orderflow.llm.packing import PackingSettings, pack_documents
from orderflow.llm.secret_rules import GENERIC_RULES
from orderflow.llm.secret_scan import scan_secrets
from orderflow.llm.tables import read_table
from orderflow.llm.top_k import search_top_k
from orderflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from orderflow.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from orderflow.llm.vectors import to_integers
from orderflow.operators.ranking import rank_globally

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Statements whose individual occurrences are counted in the license report.
BASE_STATEMENTS = ("under the MIT License", "Apache License, Version 2", "CC BY-NC")
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram and unigram log10 probabilities with a model trained on six of seven folds."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), train_on=~_in_fold(2, of=7)
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the terms in its URL."""
    verdicts = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.withColumn("terms", F.array_join("terms", ","))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of ``BASE_STATEMENTS`` matches."""
    template_ids = [
        index
        for index, template in enumerate(TEMPLATES)
        if template.text in BASE_STATEMENTS
    ]
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(template_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by 8-bit inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", to_integers("embedding", 256).alias("vector")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    clusters = cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return cluster_by_cosine(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of one of five folds are held out for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a corpus-sized mixture with at most three copies of each."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mixture(docs, source_weights(docs), total_share=1.0, max_repeats=3)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with a count per generic kind and a digest of the generic spans."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, of=5)),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources of ``docs`` in ascending order, nulls last."""
    ranked_df = rank_globally(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return ranked_df.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add a CRC-32 of each piece's token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(
        docs, PackingSettings(tokenizer_path, END_ID, sequence_length=2048)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
