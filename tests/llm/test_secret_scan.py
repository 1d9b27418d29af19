"""Secret scanning tests. All credentials are synthetic, and their checksums are computed at runtime."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.secret_rules import BASE58, BASE62, GENERIC_RULES, RULES, is_bech32
from orderflow.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.samples import bag_of

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"=:=\"' \n.é🥟İ",
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "toKen",
    "ſecret",
    "secret=",
]
FRAGMENTS += ["AKIA", "akia", "0123456789ab", "ABCDEFGH", "xyz", "00000000"]


def reference_spans(text):
    """Find secret spans by running every reference pattern over the full text, without a prefilter."""
    matches = [
        (match.start(), rule_index, kind, match.end(), match.start(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (kind, start, end, secret_start)
        for start, _, kind, end, secret_start in sorted(matches)
    ]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def with_crc32(prefix, body="MadeUpForTheTest" + "x" * 14):
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum, "big"), BASE58, 111)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_prefilter_does_not_change_matches(text):
    assert SecretScanner(GENERIC_RULES).spans(text) == reference_spans(text)


def test_scans_full_text_of_every_row(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        "f" * 23,
        "f" * 50_000,
        "token=token =abcdef",
        f"{random_text(rng, 50_000)} 🥟 passwd: abcdef",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    expected = Counter((doc_id, tuple(reference_spans(text))) for doc_id, text in rows)
    assert bag_of(scan_secrets(make_documents(spark, rows))) == expected


@pytest.mark.parametrize(
    ("kind", "key"),
    [
        ("github", with_crc32("ghp_")),
        ("npm", with_crc32("npm_")),
        ("wallet", wallet_key()),
    ],
    ids=["github", "npm", "wallet"],
)
def test_detects_only_keys_with_valid_checksums(kind, key):
    corrupted_key = key[:10] + ("a" if key[10] != "a" else "b") + key[11:]
    assert SecretScanner(RULES).spans(f"é {key} {corrupted_key}") == [
        (kind, 2, 2 + len(key), 2)
    ]


def test_bech32_validation_matches_published_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not is_bech32("A12UEL5M")
    assert not SecretScanner(RULES).spans("AGE-SECRET-KEY-1" + "Q" * 58)


def test_redaction_removes_secrets_and_preserves_other_text(spark):
    pem_block = "\n".join(
        [
            "-----BEGIN EC PRIVATE KEY-----",
            "MadeUp" * 10,
            "-----END EC PRIVATE KEY-----",
        ]
    )
    expected_by_text = {
        f"🥟 token = \"{'ab' * 20}\" and password=soupspoon!": '🥟 token = "[SECRET]" and password=[SECRET]!',
        f"AKIA{'X' * 16} {with_crc32('gho_')}\n{pem_block}\nend": "[SECRET] [SECRET]\n[SECRET]\nend",
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, "a token of thanks", "password=short"]
        },
    }
    rows = [
        *enumerate(expected_by_text),
        *enumerate(expected_by_text),
        (None, next(iter(expected_by_text))),
    ]
    docs = make_documents(spark, rows)
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert bag_of(redacted, "doc_id", "text") == Counter(
        (doc_id, expected_by_text[text]) for doc_id, text in rows
    )
    assert scan_secrets(redacted).filter("size(spans) > 0").isEmpty()


def test_handles_invalid_utf8(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FF' AS STRING), ' secret=abcdef') AS text"
    )
    assert bag_of(scan_secrets(docs), "spans") == {((("assign", 2, 15, 9),),): 1}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(redact_secrets(make_documents(spark, []))).isEmpty()
