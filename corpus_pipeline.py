"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so losing
an executor recomputes at most part of one stage. All stages except the last preserve their input
columns, regardless of column names, and empty input produces empty output.
The stages set a small Arrow batch size unless the session already configures one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import plans
from orderflow.llm.jaccard_join import drop_near_duplicates
from orderflow.llm.memory import prefer_small_batches
from orderflow.llm.mixing import mix_documents
from orderflow.llm.packing import assemble_sequences
from orderflow.llm.secret_scan import redact_secrets
from orderflow.llm.tables import read_table
from orderflow.llm.toxicity import drop_toxic
from orderflow.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Only the text is scored, without truncation; null is treated as empty. Duplicate rows get the same prediction.
    """
    prefer_small_batches(spark)
    return drop_toxic(docs, plans.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles of the full text).

    Duplicate rows collapse to one. Rows with null or blank text, or a null id, are not clustered and are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials anywhere in the text with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Rows with null text are unchanged, including their ``n_chars``.
    """
    prefer_small_batches(spark)
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Upsampled rows are exact copies. Null counts as a separate source, and null or empty texts are sampled normally.
    """
    return mix_documents(
        docs, plans.source_weights(docs), total_share=1.0, max_repeats=3
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences that each reflect the full source mix.

    Returns each chunk with its ids. Null or empty text yields a single end token; long text spans multiple chunks.
    """
    return plans.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write its training sequences, one per row."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    assemble_sequences(run(spark, arguments.data_dir)).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
