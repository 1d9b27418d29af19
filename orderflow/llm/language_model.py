"""Document scoring with an n-gram model trained on the corpus and evaluated as a weighted backoff automaton.

Each state is a history seen in training. It has an arc for each word that followed it, and a failure
arc to the same history without its oldest word. The root has an arc for every word.

The model is never pruned or collected in one place: each block of documents uses corpus-wide counts
to build only the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    positions_in_segments,
)
from orderflow.llm.counting import BLOCK_BYTES, BlockedCorpus, TotalsLookup
from orderflow.llm.words import TokenizedTexts, text_or_empty

_START, _END = 0, 1
_ROOT = 0
_LANE_TOKENS = 128
_SCORE_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating an n-gram probability with the next lower order.

    A history seen c times has the backoff mass r = ``strength`` * c ^ ``growth``, and

        P(word | history) = (count(history, word) + r * P(word | shorter history)) / (c + r).

    This is Witten-Bell interpolation, with the number of distinct successors of a history estimated
    by Heaps' law. The estimate avoids grouping by history, where frequent words would be hot keys.
    """

    strength: float = 4.0
    growth: float = 0.75


def score_documents(
    docs: DataFrame,
    train_on: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows matching ``train_on``, and score all rows.

    Each text is tokenized into ASCII-lowercased words plus an end token. The unigram probability is
    (count + 1) / (N + V + 1), for N training tokens and vocabulary size V. N-grams are identified
    by 63-bit hashes.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``trained``, ``n_tokens``,
    ``n_known`` (tokens seen in training), the log10 probabilities ``unigram_score`` and ``score``
    (under the full model), ``perplexity`` and ``train_tokens`` (N). Other columns are ignored.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows are
    each counted and scored, and null ids are preserved. All rows are used for training by default;
    rows where ``train_on`` is null are excluded. Without training rows, all scores are 0. Empty input
    produces empty output.
    """
    if order < 1 or smoothing.strength <= 0:
        raise ValueError("the order and the strength of smoothing must be positive")
    is_training = (
        F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False))
    )
    corpus = BlockedCorpus(
        docs.select(
            F.col("doc_id").cast("bigint"),
            is_training.alias("trained"),
            text_or_empty("text").alias("text"),
        ),
        block_bytes,
    )

    def count_ngrams(
        batch: pa.RecordBatch, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        trie = _Trie.build(batch, tokenized, order)
        return trie.keys, trie.counts

    ngram_totals = corpus.count(count_ngrams)
    train_tokens, vocab_size = (
        total or 0
        for total in ngram_totals.agg(
            F.sum("marked_total"), F.sum("marked_keys")
        ).first()
    )

    def score_block(
        batch: pa.RecordBatch, tokenized: TokenizedTexts, lookup_totals: TotalsLookup
    ) -> pa.Table:
        trie = _Trie.build(batch, tokenized, order)
        counts = lookup_totals(trie.keys)
        automaton = _Automaton.build(
            trie, counts, train_tokens + vocab_size + 1, smoothing
        )
        doc_starts = np.flatnonzero(trie.tokens == _START)
        is_known = (counts[trie.levels[0]][trie.tokens] > 0) & (trie.tokens != _START)
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "trained": batch["trained"],
                "n_tokens": tokenized.lengths + 1,
                "n_known": np.add.reduceat(is_known, doc_starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(
                    automaton.weights[trie.tokens], doc_starts
                ),
                "score": np.add.reduceat(automaton.traverse(trie.tokens), doc_starts),
            }
        )

    return corpus.map(ngram_totals, score_block, _SCORE_SCHEMA).withColumns(
        {
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
        }
    )


@dataclass(frozen=True)
class _Trie:
    """A trie of the distinct n-grams in a block's ``tokens``, with nodes numbered in level order.

    For each n-gram, ``parents`` points to its prefix (without the ``last`` token) and ``suffixes`` to its
    suffix (without the first token). ``counts`` holds its frequency in this block's training texts.
    """

    tokens: np.ndarray
    levels: list[slice]
    parents: np.ndarray
    last: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, batch: pa.RecordBatch, tokenized: TokenizedTexts, order: int
    ) -> _Trie:
        lengths = tokenized.lengths + 2
        positions = positions_in_segments(lengths)
        tokens = np.where(positions == 0, _START, -1).astype(np.int32)
        tokens[lengths_to_offsets(lengths)[1:] - 1] = _END
        tokens[tokens < 0] = tokenized.words + 2
        is_training = np.repeat(
            batch["trained"].to_numpy(zero_copy_only=False), lengths
        )

        # Unigrams are marked with odd keys so that N and V are summed during counting. The start token is excluded.
        token_keys = np.concatenate(
            [np.array([2, 3], np.uint64), tokenized.vocabulary | 1]
        )
        vocab_size = len(token_keys)
        levels = [slice(1, 1 + vocab_size)]
        parents, suffixes = np.full((2, 1 + vocab_size), _ROOT, np.int32)
        last_tokens = np.arange(-1, vocab_size, dtype=np.int32)
        keys = np.concatenate([np.zeros(1, np.uint64), token_keys])
        node_ids = tokens.astype(np.int64) + 1
        counts = np.bincount(node_ids[is_training], minlength=1 + vocab_size)
        for history_length in range(1, order):
            ngram_ends = np.flatnonzero(positions >= history_length)
            labels, inverse = np.unique(
                node_ids[ngram_ends - 1] * vocab_size + tokens[ngram_ends],
                return_inverse=True,
            )
            parent, token = np.divmod(labels, vocab_size)
            suffix = np.empty(len(labels), np.int32)
            suffix[inverse] = node_ids[ngram_ends]
            node_ids[ngram_ends] = len(keys) + inverse
            levels.append(slice(len(keys), len(keys) + len(labels)))
            parents = np.concatenate([parents, parent], dtype=np.int32)
            last_tokens = np.concatenate([last_tokens, token], dtype=np.int32)
            suffixes = np.concatenate([suffixes, suffix])
            keys = np.concatenate(
                [keys, extend_hashes(keys[parent], token_keys[token]) << 1]
            )
            counts = np.concatenate(
                [
                    counts,
                    np.bincount(
                        inverse[is_training[ngram_ends]], minlength=len(labels)
                    ),
                ]
            )
        return cls(tokens, levels, parents, last_tokens, suffixes, keys, counts)


@dataclass(frozen=True)
class _Automaton:
    """A backoff automaton with arcs sorted by ``labels`` (state * ``width`` + token) and one failure arc per state.

    Weights are log10 probabilities. The root's arcs come first, in token order.
    """

    width: int
    memory: int
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls, trie: _Trie, counts: np.ndarray, root_mass: int, smoothing: Smoothing
    ) -> _Automaton:
        unigrams = trie.levels[0]
        highest_order = trie.levels[-1]
        vocab_size = unigrams.stop - unigrams.start
        states = slice(0, highest_order.start)
        history_counts = np.maximum(counts[states], 1)
        backoff_mass = smoothing.strength * history_counts**smoothing.growth
        total_mass = history_counts + backoff_mass

        probs = np.ones(len(counts))
        probs[unigrams] = (counts[unigrams] + 1) / root_mass
        for level in trie.levels[1:]:
            history = trie.parents[level]
            probs[level] = (
                counts[level] + backoff_mass[history] * probs[trie.suffixes[level]]
            ) / total_mass[history]
        # The transition from the end of one text through the root to the start of the next has zero cost.
        probs[unigrams.start + _START] = 1.0
        failure_weights = np.where(
            trie.last[states] == _END, 0.0, np.log10(backoff_mass / total_mass)
        )

        has_arc = counts > 0
        has_arc[_ROOT], has_arc[unigrams] = False, True
        arcs = np.flatnonzero(has_arc)
        is_state = (arcs < states.stop) & (counts[arcs] > 0)
        return cls(
            width=vocab_size,
            memory=len(trie.levels) - 1,
            labels=trie.parents[arcs].astype(np.int64) * vocab_size + trie.last[arcs],
            weights=np.log10(probs[arcs]),
            targets=np.where(is_state, arcs, trie.suffixes[arcs]).astype(np.int32),
            failure_weights=failure_weights,
            failure_targets=trie.suffixes[states],
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its history, including failure arc weights.

        Tokens are split into lanes that are processed in lockstep. A state depends on at most the last
        ``memory`` tokens, so each lane starts that many tokens early to reach the correct initial state.
        """
        n_lanes = math.ceil(len(tokens) / _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self.memory, n_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=_END,
        )
        states = np.full(n_lanes, _ROOT, np.int64)
        log_probs = np.zeros((self.memory + _LANE_TOKENS, n_lanes))
        for step, step_log_probs in enumerate(log_probs):
            token = padded[step::_LANE_TOKENS]
            pending_lanes = np.arange(n_lanes)
            while len(pending_lanes):
                state = states[pending_lanes]
                label = state * self.width + token[pending_lanes]
                arc = np.searchsorted(self.labels, label, side="right") - 1
                has_arc = self.labels[arc] == label
                matched_lanes = pending_lanes[has_arc]
                arc = arc[has_arc]
                step_log_probs[matched_lanes] += self.weights[arc]
                states[matched_lanes] = self.targets[arc]
                pending_lanes = pending_lanes[~has_arc]
                state = state[~has_arc]
                step_log_probs[pending_lanes] += self.failure_weights[state]
                states[pending_lanes] = self.failure_targets[state]
        return log_probs[self.memory :].T.ravel()[: len(tokens)]
