import random
import re
from collections import Counter

import pytest

from orderflow.llm.license_templates import NOTICES, TEMPLATES, Template
from orderflow.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, lower, random_text
from tests.samples import bag_of, physical_plan, collect_rows


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_finds_every_exact_template_match(spark):
    rng = random.Random(1)
    phrases = ["a b a", "a a a a", "b c a b c", "under the kit license"]
    texts = [
        "".join(
            rng.choice("aaAbbc") + rng.choice([" ", "-", ",\n", "_"]) for _ in range(80)
        )
        for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "UNDER the KIT license",
        "under the \u212ait license",
        "under the kit licenseé",
        "a b",
    ]
    texts += ["under the kit and the kit license", f"{random_text(rng, 30_000)} a b a"]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[3]),
    ]

    def build_expected_row(doc_id, text):
        words = license_words(text)
        spans = sorted(
            (start, start + len(phrase.split()) - 1, phrase, template_id, 1.0)
            for template_id, phrase in enumerate(phrases)
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        )
        return (
            doc_id,
            len(words),
            tuple(spans),
            tuple(sorted({span[2] for span in spans})),
            float(bool(spans)),
        )

    scanned = scan_licenses(
        make_documents(spark, rows), [Template(phrase, phrase) for phrase in phrases]
    )
    assert bag_of(scanned) == Counter(build_expected_row(*row) for row in rows)


def test_fuzzy_matching_merges_votes_from_neighbouring_diagonals(spark):
    words = [f"term{i}" for i in range(40)]
    cases = {
        "whole": (words, [(0, 39, 1.0)]),
        "two words added": (
            ["so", *words[:20], "you", "see", *words[20:]],
            [(1, 42, 40 / 42)],
        ),
        "three words missing": (
            words[:10] + words[11:25] + words[27:],
            [(0, 36, 37 / 40)],
        ),
        "a word replaced": ([*words[:20], "other", *words[21:]], [(0, 39, 39 / 40)]),
        "twice in a row": (words + words, [(0, 39, 1.0), (40, 79, 1.0)]),
        "only half": (words[:20], []),
        "halves far apart": (words[:20] + ["filler"] * 30 + words[20:], []),
        "out of order": ([words[i ^ 4] for i in range(40)], []),
    }
    rows = enumerate(" ".join(case_words) for case_words, _ in cases.values())
    scanned = scan_licenses(
        make_documents(spark, rows), [Template("terms", " ".join(words), 0.7)]
    ).orderBy("doc_id")
    actual = [
        [(first, last, score) for first, last, _, _, score in spans]
        for (spans,) in collect_rows(scanned, "spans")
    ]
    assert dict(zip(cases, actual)) == {
        name: spans for name, (_, spans) in cases.items()
    }


def test_each_bundled_template_matches_only_its_own_label(spark):
    texts = [f"Soup of the day. {template.text} Enjoy!" for template in TEMPLATES]
    texts += [
        notice.text.replace(" of ", " of just ", 1).replace(" this ", " the ", 1)
        for notice in NOTICES
    ]
    scanned = scan_licenses(make_documents(spark, enumerate(texts))).orderBy("doc_id")
    assert collect_rows(scanned, "labels") == [
        ((template.label,),) for template in TEMPLATES + NOTICES
    ]


def test_scan_runs_in_jvm_and_does_not_shuffle_text(spark, sample_dir):
    plan = physical_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(text|words)#", columns) for columns in shuffle_inputs
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(make_documents(spark, []), [Template("short", "MIT License.")])
