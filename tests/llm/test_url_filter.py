import pytest

from orderflow.llm.plans import URL_RULES
from orderflow.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from tests.llm.corpus import with_clashing_columns
from tests.samples import create_dataframe, physical_plan, collect_rows

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "casino.example.com/en/": ("", "", None, BLOCK),
    "http://example.com": ("example.com", "", None, ALLOW),
    "http://example.com?next=/en/": ("example.com", "", None, ALLOW),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://EXAMPLE.com/en/A?b#c": ("example.com", "/en/A", "example.com/en/", BLOCK),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://m.www.example.com/en/casino": (
        "m.www.example.com",
        "/en/casino",
        "www.example.com/en/",
        ALLOW,
    ),
    "x://Ä.example.net/fr/a\nb://c": (
        "Ä.example.net",
        "/fr/a\nb://c",
        "net/fr/",
        BLOCK,
    ),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, ALLOW),
    "http://example.org/Casino777": ("example.org", "/Casino777", None, BLOCK),
    "http://example.org/?q=c%61sino": ("example.org", "/", None, BLOCK),
    "http://example.org/specialist": ("example.org", "/specialist", None, ALLOW),
    "http://example.org/essex/alphabets": (
        "example.org",
        "/essex/alphabets",
        None,
        ALLOW,
    ),
    "http://example.org/adult/adult": ("example.org", "/adult/adult", None, ALLOW),
    "http://example.org/cheap-pills": ("example.org", "/cheap-pills", None, BLOCK),
    "http://example.org/free-cheap": ("example.org", "/free-cheap", None, ALLOW),
    "http://example.org/#"
    + "a-" * 100_000
    + "casino": ("example.org", "/", None, BLOCK),
}


def make_pages(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, "page_id bigint, url string", rows)
    )


def test_rules_take_precedence_over_terms(spark):
    rows = [*enumerate(CASES), (3, "casino.example.com/en/"), (None, "")]
    verdicts = classify_urls(make_pages(spark, rows), URL_RULES)
    assert collect_rows(verdicts, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *CASES[url]) for page_id, url in rows
    ]
    assert "Exchange" not in physical_plan(verdicts)


def test_applies_custom_vocabulary_and_reports_hits(spark):
    vocabulary = UrlVocabulary(
        frozenset({"Rotten"}),
        {"stale": 2.0, "stale-bread": 0.25, "bread": 0.25},
        3,
        2.5,
    )
    urls = enumerate(["rotten/rotten", "stale.stale_bread", "stale-bread"])
    verdicts = classify_urls(make_pages(spark, urls), vocabulary=vocabulary)
    assert collect_rows(
        verdicts, "terms", "strict_hits", "soft_hits", "soft_weight", "verdict"
    ) == [
        (("rotten",), 2, 0, 0, BLOCK),
        (("bread", "stale"), 0, 3, 2.25, ALLOW),
        (("bread", "stale", "stale-bread"), 0, 3, 2.5, BLOCK),
    ]


def test_rule_order_breaks_ties_and_vocabulary_can_be_empty(spark):
    rules = [UrlRule(BLOCK, "Example.org"), UrlRule(ALLOW, "example.org")]
    urls = make_pages(spark, [(1, "http://example.org"), (2, "casino")])
    assert collect_rows(
        classify_urls(urls, rules, UrlVocabulary(frozenset(), {})), "verdict"
    ) == [(BLOCK,), (ALLOW,)]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, []), URL_RULES).isEmpty()


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="a verdict is"):
        UrlRule("maybe", "example.org")
