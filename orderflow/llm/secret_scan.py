"""Detect and redact credentials in text without a shuffle.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regex runs only at
a keyword hit, anchored at that position, and a match is kept only if it passes the length check and
any checksum validation. Most texts have no keyword hits and skip regex matching entirely.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.memory import iter_releasing_memory
from orderflow.llm.secret_rules import RULES, SecretRule
from orderflow.llm.words import text_or_empty


class Span(NamedTuple):
    """A match over the code point range [``start``, ``end``). The secret value begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each row of ``docs`` (``doc_id``, ``text``); see :class:`Span`.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped
    but still consumes its text. Matches of different kinds may overlap. Spans are sorted by start
    offset, then by the order of ``rules``. Other columns are ignored.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids
    are preserved, and empty input produces empty output.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "secret_start": pa.int32(),
        }
    )

    @F.arrow_udf("array<struct<kind string, start int, end int, secret_start int>>")
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in iter_releasing_memory(batches):
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
            )

    return docs.select("doc_id", find_secrets(text_or_empty("text")).alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns of ``docs``.

    The variable name in an assignment is preserved, and overlapping secrets are merged into one
    placeholder. Texts without secrets, including null and empty texts, are unchanged.
    """

    @F.arrow_udf("string")
    def redact_or_null(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in iter_releasing_memory(batches):
            yield pa.array(
                [scanner.redact(text.as_py(), placeholder) for text in texts],
                pa.string(),
            )

    return docs.withColumn(
        "text", F.coalesce(redact_or_null(text_or_empty("text")), "text")
    )


class SecretScanner:
    """Match secret rules using one automaton for all keywords and one for each alphabet-only rule."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        # Each automaton is keyed by the byte translation table applied to its input.
        self._automata: dict[bytes, ahocorasick.Automaton] = defaultdict(
            ahocorasick.Automaton
        )
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._add(bytes(range(256)).lower(), keyword.lower(), rule_index)
            if rule.alphabet:
                alphabet_table = bytes(
                    ord("x" if chr(code) in rule.alphabet else " ")
                    for code in range(256)
                )
                self._add(alphabet_table, "x" * rule.min_length, rule_index)
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in ``text``, sorted by start offset."""
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in sorted(self._hits(text)):
            rule = self._rules[rule_index]
            if start >= last_match_ends[rule_index] and (
                match := rule.pattern.match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                secret_group = rule.pattern.groupindex.get("secret", 0)
                if len(match[secret_group]) >= rule.min_length and rule.validate(
                    match[secret_group]
                ):
                    spans.append(
                        Span(rule.kind, start, match.end(), match.start(secret_group))
                    )
        return spans

    def redact(self, text: str, placeholder: str) -> str | None:
        """Return ``text`` with secrets replaced by ``placeholder``, or None if it contains no secrets."""
        parts, position = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.spans(text)
        ):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    def _add(self, translation_table: bytes, keyword: str, rule_index: int) -> None:
        _, rule_indices = self._automata[translation_table].get(keyword, (0, []))
        self._automata[translation_table].add_word(
            keyword, (len(keyword), [*rule_indices, rule_index])
        )

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each keyword hit."""
        ascii_bytes = text.encode("ascii", errors="replace")
        for translation_table, automaton in self._automata.items():
            for end, (length, rule_indices) in automaton.iter(
                ascii_bytes.translate(translation_table).decode("ascii")
            ):
                for rule_index in rule_indices:
                    yield end + 1 - length, rule_index
