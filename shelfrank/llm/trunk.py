"""Frequent contexts of a suffix tree (the trunk) and their next-word counts.

The set of contexts is small enough to broadcast. A token's anchor is the longest context that is a suffix of its history.
The next-word counts are large, so they are bucketed by word: one bucket holds a word's counts for every trunk state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import most_frequent_condition, sum_batches
from shelfrank.llm.token_blocks import (
    BLOCK_SCHEMA,
    PACKED_WRITE_OPTIONS,
    TokenChunk,
    TokenLayout,
    compress,
    decompress,
    factorize,
    extend_context_hashes,
    map_rows,
)
from shelfrank.staging import stage, staged_briefly

ADDED_COUNT = 0.1
DISCOUNT = 0.9
ROOT = 0

# Larger than any code, with well-mixed bits so that pair keys are evenly distributed in a hash table.
_KEY_BASE = 0x9E3779B1


class Trunk:
    """States numbered in depth order. Once counted, ``totals`` and ``kinds`` hold their total and distinct next words."""

    def __init__(self, states: list[tuple[int, int, int]]):
        self.depths, contexts, suffixes = np.array(
            [(0, 0, 0), *sorted(states)], np.int64
        ).T.copy()
        self.contexts = pd.Index(contexts)
        self.parents = self.contexts.get_indexer(suffixes)
        self.max_depth, self.number_type = int(self.depths[-1]), np.min_scalar_type(
            len(self)
        )
        self.totals, self.kinds = np.zeros((2, len(self)), np.int64)

    def __len__(self) -> int:
        return len(self.depths)

    def anchors(self, chunk: TokenChunk) -> np.ndarray:
        words = chunk.context_words()
        contexts = self.contexts.to_numpy()
        unigram_states = np.maximum(self.contexts.get_indexer(words), ROOT).astype(
            self.number_type
        )
        anchors = np.roll(unigram_states.take(chunk.codes), 1)
        positions = np.flatnonzero(anchors != ROOT)
        for depth in range(2, self.max_depth + 1):
            positions = positions[_is_consecutive(positions)]
            states = self.contexts.get_indexer(
                extend_context_hashes(
                    contexts.take(anchors[positions]),
                    words[chunk.codes[positions - depth]],
                )
            )
            matched = np.flatnonzero(states > ROOT)
            positions = positions[matched]
            anchors[positions] = states[matched]
        return anchors

    def longest_suffixes(self, among: np.ndarray) -> np.ndarray:
        """Return each state's longest suffix in the ``among`` mask, which may be the state itself."""
        states = np.arange(len(self))
        for _ in range(self.max_depth):
            states = np.where(among[states], states, self.parents[states])
        return states.astype(self.number_type)


class NextWordCounts:
    """One bucket's distinct ``words`` and the ``counts`` of its observed (word code, state) pairs."""

    def __init__(self, table: bytes | None):
        words, states_per_word, self.states, self.counts = (
            decompress(table) if table else np.zeros((4, 0), np.int64)
        )
        self.words = pd.Index(words)
        self.codes = np.repeat(np.arange(len(words)), states_per_word)
        self._pairs = pd.Index(pair_keys(self.codes, self.states))
        self._counts = np.append(self.counts, 0)
        self._root_counts = np.append(self.counts[self.states == ROOT], 0)

    def along_paths(
        self, codes: np.ndarray, anchors: np.ndarray, trunk: Trunk
    ) -> Iterator[tuple]:
        """For each depth, yield the indices of tokens anchored at least that deep, and their states and counts at that depth."""
        yield slice(None), ROOT, self._root_counts[codes]
        for depth in range(1, trunk.max_depth + 1):
            indices = np.flatnonzero((trunk.depths >= depth)[anchors])
            states = trunk.longest_suffixes(trunk.depths <= depth)[anchors[indices]]
            yield indices, states, self._counts[
                self._pairs.get_indexer(pair_keys(codes[indices], states))
            ]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two codes into one integer key. An unknown code (-1) gives a key that matches no known pair."""
    return first.astype(np.int64) * _KEY_BASE + second


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(keys, _KEY_BASE)


def smoothed_probabilities(
    path: list[tuple], trunk: Trunk, held_out: int = 0
) -> np.ndarray:
    """Return each word's smoothed probability at the deepest state of its path, excluding ``held_out`` occurrences."""
    for depth, (indices, states, counts) in enumerate(path):
        count = counts - held_out
        total = trunk.totals[states] - held_out
        num_distinct = trunk.kinds[states] - (held_out and count == 0)
        if depth == 0:
            probs = (count + ADDED_COUNT) / (total + ADDED_COUNT * (num_distinct + 1))
        else:
            probs[indices] = (
                np.maximum(count - DISCOUNT, 0)
                + DISCOUNT * num_distinct * probs[indices]
            ) / total
    return probs


def find_trunk(
    chunks: DataFrame, num_tokens: int, max_depth: int, min_share: float
) -> Trunk:
    """Build a trunk from the root and every repeated context that may reach ``min_share`` (at most ``2 * max_depth / min_share``).

    Each chunk emits the contexts that reach half of ``min_share`` locally. A context's omitted occurrences total less
    than half the global threshold, so any context that reaches the threshold is emitted with at least the other half.
    """
    schema = "depth int, context long, suffix long, count long"
    candidates = map_rows(
        chunks, _find_candidate_contexts, schema, max_depth, min_share / 2
    )
    context_counts = candidates.groupBy("depth", "context", "suffix").agg(
        F.sum("count").alias("count")
    )
    return Trunk(
        context_counts.where(F.col("count") >= max(num_tokens * min_share / 2, 2))
        .drop("count")
        .collect()
    )


def count_next_words(chunks: DataFrame, trunk: Trunk, layout: TokenLayout) -> DataFrame:
    """Stage one serialized ``NextWordCounts`` table per bucket, and set ``trunk.totals`` and ``trunk.kinds``."""

    def count_bucket(blocks: pa.Table) -> pa.Table:
        (words,), anchors, counts = layout.receive(blocks, 1, trunk.number_type, "i4")
        codes, words = factorize(words)
        depths, levels = trunk.depths[anchors], []
        keys, sums = np.zeros((2, 0), np.int64)
        for depth in range(trunk.max_depth, -1, -1):
            at_depth = np.flatnonzero(depths == depth)
            pair_codes, keys = factorize(
                np.append(keys, pair_keys(codes[at_depth], anchors[at_depth]))
            )
            sums = np.bincount(pair_codes, np.append(sums, counts[at_depth])).astype(
                np.int64
            )
            level_codes, level_states = split_keys(keys)
            levels.append((level_codes, level_states, sums))
            keys = pair_keys(level_codes, trunk.parents[level_states])
        codes, states, counts = map(np.concatenate, zip(*levels))
        order = np.argsort(pair_keys(codes, states))
        table = compress(words, np.bincount(codes), states[order], counts[order])
        return pa.table({"bucket": blocks["bucket"][:1], "table": [table]})

    pairs = map_rows(chunks, _partition_pairs, BLOCK_SCHEMA, trunk, layout)
    tables = stage(
        pairs.groupBy("bucket").applyInArrow(count_bucket, "bucket int, table binary"),
        **PACKED_WRITE_OPTIONS,
    )
    trunk.totals, trunk.kinds = _sum_by_state(tables, _count_terms, 2, trunk).astype(
        np.int64
    )
    return tables


def compute_divergences(tables: DataFrame, trunk: Trunk) -> np.ndarray:
    """Return each state's mean leave-one-out log-likelihood gain over its parent, in nats."""
    (total_gain,) = _sum_by_state(tables, _divergence_terms, 1, trunk)
    return (total_gain / np.maximum(trunk.totals, 1)).round(9)


def collect_frequent_pairs(
    tables: DataFrame, trunk: Trunk, among: np.ndarray, max_rows: int, *columns: str
) -> pd.DataFrame:
    """Collect the most frequent pairs for the states in the ``among`` mask, indexed by feature (word hash XOR state).

    Available columns are ``state``, ``count``, ``probability``, ``left_out`` and ``base`` (the probability at the root).
    """
    schema = "feature long, state int, count long, probability double, left_out double, base double"
    repeated_pairs = map_rows(tables, _extract_repeated_pairs, schema, trunk, among)
    with staged_briefly(
        repeated_pairs.select(*dict.fromkeys(["feature", "count", *columns]))
    ) as pairs:
        top_pairs = pairs.where(
            most_frequent_condition(pairs, "count", max_rows)
        ).select("feature", *columns)
        return top_pairs.toArrow().to_pandas().set_index("feature")


def _sum_by_state(
    tables: DataFrame, terms_fn: Callable[..., tuple], num_metrics: int, trunk: Trunk
) -> np.ndarray:
    """Sum metrics by state, where ``terms_fn(next_words, trunk)`` returns ``(states, *metrics)``. Each task sums its buckets."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((num_metrics, len(trunk)))
        for table in batch["table"]:
            states, *metrics = terms_fn(NextWordCounts(table.as_py()), trunk)
            sums += [np.bincount(states, weights, len(trunk)) for weights in metrics]
        return sums

    return sum_batches(
        tables.select("table"),
        sum_batch,
        (num_metrics, len(trunk)),
        precision=np.float64,
    )


def _is_consecutive(positions: np.ndarray) -> np.ndarray:
    """Return the indices of the positions that immediately follow the previous one.

    A context is at most as frequent as its prefix, which is the previous token's context.
    A frequent context can therefore only extend to another if the previous token has one of the same length.
    """
    return np.flatnonzero(np.diff(positions) == 1) + 1


def _find_candidate_contexts(row: dict, max_depth: int, share: float) -> dict:
    chunk = TokenChunk(*decompress(row["tokens"]))
    words = chunk.context_words()
    candidates = [np.zeros((4, 0), np.int64)]
    positions, suffixes, codes, contexts = (
        np.arange(1, len(chunk.codes)),
        0,
        chunk.codes[:-1],
        words,
    )
    for depth in range(1, max_depth + 1):
        if depth > 1:
            codes, contexts = pd.factorize(
                extend_context_hashes(suffixes, words[chunk.codes[positions - depth]])
            )
        counts, parents = np.bincount(codes, minlength=len(contexts)), np.empty_like(
            contexts
        )
        parents[codes] = suffixes
        is_frequent = (counts >= share * len(chunk.codes)) & (contexts != 0)
        candidate_columns = [
            column[is_frequent] for column in (contexts, parents, counts)
        ]
        candidates.append(
            np.stack([np.full(is_frequent.sum(), depth), *candidate_columns])
        )
        extendable = np.flatnonzero(is_frequent[codes])
        extendable = extendable[_is_consecutive(positions[extendable])]
        positions = positions[extendable]
        suffixes = contexts[codes[extendable]]
    return dict(
        zip(("depth", "context", "suffix", "count"), np.concatenate(candidates, axis=1))
    )


def _partition_pairs(row: dict, trunk: Trunk, layout: TokenLayout) -> dict:
    chunk = TokenChunk(*decompress(row["tokens"]))
    keys, counts = np.unique(
        pair_keys(chunk.codes, trunk.anchors(chunk)), return_counts=True
    )
    codes, anchors = split_keys(keys)
    word_hashes = chunk.hashes[codes]
    return layout.deal(
        word_hashes,
        [word_hashes],
        anchors.astype(trunk.number_type),
        counts.astype(np.int32),
    )


def _count_terms(seen: NextWordCounts, trunk: Trunk) -> tuple:
    return seen.states, seen.counts, np.ones(len(seen.states))


def _divergence_terms(seen: NextWordCounts, trunk: Trunk) -> tuple:
    codes, states, counts = (
        column[seen.states != ROOT] for column in (seen.codes, seen.states, seen.counts)
    )
    state_probs, parent_probs = (
        smoothed_probabilities(list(seen.along_paths(codes, anchors, trunk)), trunk, 1)
        for anchors in (states, trunk.parents[states])
    )
    return states, counts * np.log(state_probs / parent_probs)


def _extract_repeated_pairs(row: dict, trunk: Trunk, among: np.ndarray) -> dict:
    next_words = NextWordCounts(row["table"])
    indices = np.flatnonzero((next_words.counts > 1) & among[next_words.states])
    codes = next_words.codes[indices]
    states = next_words.states[indices]
    path = list(next_words.along_paths(codes, states, trunk))
    return {
        "feature": next_words.words.to_numpy()[codes] ^ states,
        "state": states,
        "count": next_words.counts[indices],
        "probability": smoothed_probabilities(path, trunk),
        "left_out": smoothed_probabilities(path, trunk, 1),
        "base": smoothed_probabilities(path[:1], trunk),
    }
