"""Classify URLs using allow and block rules, falling back to weighted term matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags a URL as pornography, gambling, drug spam or piracy.
STRICT_TERMS = frozenset(
    "camgirl camgirls casino casinos cialis hentai keygen porn porno pornography sexcam sportsbook viagra warez "
    "xxx".split()
)
# Terms that also have benign uses. The higher the weight, the less likely the term is benign.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bets betting erotic escort escorts gambling jackpot nude nudes pills spam".split(),
        0.7,
    ),
    **dict.fromkeys(
        "ads bet crack dating fetish loans payday poker replica roulette sex slots torrent".split(),
        0.5,
    ),
    **dict.fromkeys(
        "bonus cams cash cheap click free girls hot pharmacy prize track tracker win".split(),
        0.3,
    ),
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any ``strict`` term, or by at least ``min_soft_terms`` distinct ``soft`` terms
    with a total weight of at least ``min_soft_weight``.
    """

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) without a shuffle. Other columns are ignored.

    ``host`` runs from the first ``://`` to the next slash, query or fragment and is ASCII-lowercased.
    ``path`` runs from there to the query or fragment. The longest matching ``rule`` determines the
    ``verdict``, with ties broken by rule order. If no rule matches, terms in the full URL determine it.
    Terms are matched case-insensitively after percent-decoding, but not inside a longer run of letters.
    ``terms``, ``strict_hits``, ``soft_hits``, ``soft_weight`` and ``term_verdict`` report those matches.

    A URL that is null or has no ``://`` gets an empty host and path; null and empty URLs are allowed.
    URLs are not truncated, duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        _term_hits(url, vocabulary).alias("hits"),
    )
    strict_hits = F.filter("hits", lambda hit: hit["is_strict"])
    soft_hits = F.filter("hits", lambda hit: ~hit["is_strict"])
    soft_weight = F.round(_array_sum(soft_hits["weight"]), 9)
    meets_thresholds = (F.size(soft_hits) >= vocabulary.min_soft_terms) & (
        soft_weight >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.size(strict_hits) > 0) | meets_thresholds, BLOCK
    ).otherwise(ALLOW)
    return parsed_urls.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", term_verdict).alias("verdict"),
        F.col("hits.term").alias("terms"),
        _array_sum(strict_hits["count"]).cast("bigint").alias("strict_hits"),
        _array_sum(soft_hits["count"]).cast("bigint").alias("soft_hits"),
        soft_weight.alias("soft_weight"),
        term_verdict.alias("term_verdict"),
    )


def _term_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Return the sorted distinct terms found in a URL, each with its strict flag, weight and hit count."""
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {
        term.lower(): weight for term, weight in vocabulary.soft.items()
    } | dict.fromkeys(strict_terms, 1.0)
    hit_type = pa.struct(
        {
            "term": pa.string(),
            "is_strict": pa.bool_(),
            "weight": pa.float64(),
            "count": pa.int64(),
        }
    )

    @F.arrow_udf(
        "array<struct<term string, is_strict boolean, weight double, count bigint>>"
    )
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def scan_url(raw_url: str) -> list[tuple]:
            text = f"/{unquote(raw_url).lower()}/"
            hits = automaton.iter(text) if weights else ()
            words = (
                term
                for end, term in hits
                if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
            )
            return [
                (term, term in strict_terms, weights[term], count)
                for term, count in sorted(Counter(words).items())
            ]

        for urls in batches:
            yield pa.array(map(scan_url, urls.to_pylist()), pa.list_(hit_type))

    return find_terms(url)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a row's ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
