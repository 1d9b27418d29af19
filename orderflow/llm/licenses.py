"""License detection by diagonal voting, using only built-in Spark functions.

Each word trigram is hashed and joined to its occurrences in the templates. A hit votes for the
diagonal (text position - template offset) at which the template would start. An exact copy puts all
its votes on one diagonal, while each inserted or deleted word shifts the remaining votes by one, so
nearby diagonals are merged into a band. A band becomes a span if its hits, chained in order, cover
enough of the template. Hits are shuffled, but full texts never are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.license_templates import TEMPLATES, Template
from orderflow.llm.words import ascii_lower

_NGRAM_SIZE = 3
_MAX_DRIFT_WORDS = 8
_MAX_BROADCAST_CHARACTERS = 10_000_000
# Matches all non-alphanumeric ASCII characters. Assumes the text is already lowercased.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN_FIELDS = ["first_word", "last_word", "label", "template", "score"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Detect license text in ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans``, ``labels`` (distinct and sorted)
    and ``score`` (the highest span score, or 0). Other columns are ignored.

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. Each span has
    a zero-based ``first_word`` and ``last_word``, a ``label``, a ``template`` index and a ``score``:
    the number of matched words divided by the template or span length, whichever is greater. Every
    occurrence of an exact template is reported. Among overlapping fuzzy matches, only the highest
    scoring is kept, with ties broken by template index and then position.

    Null and empty texts have no words or spans, and long texts are not truncated. Duplicate rows and
    rows with a null or duplicate id each get the result for their own text. Empty input produces
    empty output.
    """
    tokenized = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document"),
        _split_words(F.coalesce("text", F.lit(""))).alias("words"),
    )
    hits = _explode_ngrams(tokenized, "position").join(
        _template_ngrams(docs.sparkSession, templates), "hash"
    )
    spans = _drop_weaker_overlaps(_verify_bands(_group_into_bands(hits)))
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct(*_SPAN_FIELDS))).alias("spans")
    )
    spans_or_empty = F.coalesce("spans", F.array())
    return (
        tokenized.select("document", F.size("words").cast("bigint").alias("n_words"))
        .join(spans_by_doc, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            spans_or_empty.alias("spans"),
            F.sort_array(F.array_distinct(spans_or_empty["label"])).alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        )
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), _SEPARATORS), "")


def _explode_ngrams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its position, ``hash`` and words (``<position_col>_words``)."""
    ngram = [F.get("words", F.col(position_col) + i) for i in range(_NGRAM_SIZE)]
    return df.select(
        "*", F.posexplode_outer("words").alias(position_col, "word")
    ).select(
        *df.drop("words").columns,
        position_col,
        F.xxhash64(*ngram).alias("hash"),
        F.struct(*[word.alias(f"word_{i}") for i, word in enumerate(ngram)]).alias(
            f"{position_col}_words"
        ),
    )


def _template_ngrams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    for template in templates:
        if (
            len(re.sub(_SEPARATORS, " ", template.text.lower()).strip(" ").split(" "))
            < _NGRAM_SIZE
        ):
            raise ValueError(
                f"a template needs {_NGRAM_SIZE} words or more: {template.text!r}"
            )
    templates_df = spark.sql(
        "SELECT template, label, get(:texts, template) AS text, get(:scores, template) AS min_score"
        " FROM posexplode(:labels) AS labels(template, label)",
        args={
            "labels": [template.label for template in templates],
            "texts": [template.text for template in templates],
            "scores": [float(template.min_score) for template in templates],
        },
    )
    tokenized = (
        templates_df.withColumn("words", _split_words(F.col("text")))
        .withColumn("length", F.size("words"))
        .drop("text")
    )
    ngrams = _explode_ngrams(tokenized, "offset").filter(
        F.col("offset") + _NGRAM_SIZE <= F.col("length")
    )
    can_broadcast = (
        sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARACTERS
    )
    return F.broadcast(ngrams) if can_broadcast else ngrams


def _group_into_bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's ``hits``, sorted by text position."""
    group_cols = ["document", "template", "label", "length", "min_score"]
    hit = F.struct(
        "position",
        "offset",
        (F.col("position_words") == F.col("offset_words")).alias("is_real"),
    )
    diagonals = hits.groupBy(
        *group_cols, (F.col("position") - F.col("offset")).alias("diagonal")
    ).agg(F.collect_set(hit).alias("votes"))
    # Keep the allowed drift below the template length so that consecutive copies are not merged.
    max_drift = F.least(
        F.floor((1 - F.col("min_score")) * F.col("length")), F.lit(_MAX_DRIFT_WORDS)
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > max_drift, F.lit(True)
    )
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy(*group_cols, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("hits"))
        .filter(F.size("hits") * _NGRAM_SIZE >= F.col("min_score") * F.col("length"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Drop hash collisions, chain each band's hits in template order, and return the spans that reach ``min_score``."""

    def extend_chain(chain: Column, hit: Column) -> Column:
        n_new_words = F.least(
            hit["position"] - chain["position"],
            hit["offset"] - chain["offset"],
            F.lit(_NGRAM_SIZE),
        )
        return F.when(
            n_new_words > 0, make_chain_state(hit, chain["matched"] + n_new_words)
        ).otherwise(chain)

    def make_chain_state(hit: Column, n_matched: Column) -> Column:
        return F.struct(
            hit["position"].alias("position"),
            hit["offset"].alias("offset"),
            n_matched.alias("matched"),
        )

    first_hit = F.get("hits", 0)
    max_length = F.greatest("length", F.col("last_word") - F.col("first_word") + 1)
    return (
        bands.withColumn("hits", F.filter("hits", lambda hit: hit["is_real"]))
        .withColumn(
            "chain",
            F.aggregate(
                "hits", make_chain_state(first_hit, F.lit(_NGRAM_SIZE)), extend_chain
            ),
        )
        .withColumns(
            {
                "first_word": first_hit["position"],
                "last_word": F.col("chain.position") + _NGRAM_SIZE - 1,
            }
        )
        .withColumn("score", F.col("chain.matched") / max_length)
        .filter(F.col("score") >= F.col("min_score"))
        .select("document", *_SPAN_FIELDS, (F.col("min_score") >= 1).alias("is_exact"))
    )


def _drop_weaker_overlaps(spans: DataFrame) -> DataFrame:
    """Keep all spans of exact templates and the highest-scoring span in each group of overlapping fuzzy matches.

    Notices of related licenses differ by only a word or two, so one passage can match several templates.
    """
    position_window = Window.partitionBy("document", "is_exact").orderBy(
        "first_word", "template"
    )
    prev_max_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("document", "is_exact", "passage").orderBy(
        F.desc("score"), "template", "first_word"
    )
    return (
        spans.withColumn(
            "opens_passage", F.coalesce(F.col("first_word") > prev_max_end, F.lit(True))
        )
        .withColumn("passage", F.count_if("opens_passage").over(position_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("is_exact") | (F.col("place") == 1))
    )
