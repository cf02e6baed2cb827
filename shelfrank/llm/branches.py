"""The part of a suffix tree that is too large to broadcast.

A token's anchor is its state in the trunk, and its branch is that context extended by one word. Branches are
infrequent, so they cause no key skew, and a branch's own tokens are enough to evaluate it and all its longer
contexts. Branches are hash-partitioned into buckets, and each task processes one bucket at a time. Buckets store
counts, which are far more compact than probabilities.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.routes import RoutedChunk
from shelfrank.llm.token_blocks import (
    BLOCK_SCHEMA,
    PACKED_WRITE_OPTIONS,
    NUM_ROUNDS,
    TokenLayout,
    compress,
    lookup_in_buckets,
    decompress,
    factorize,
    extend_context_hashes,
    map_rows,
    unpack_encoded_blocks,
)
from shelfrank.llm.trunk import DISCOUNT, NextWordCounts, Trunk, smoothed_probabilities
from shelfrank.staging import stage

_BRANCH_SCHEMA = "bucket int, table binary, anchors array<int>, states array<long>"


class Branches:
    """A bucket's retained states, with their next-word counts and each next word's anchor probability."""

    def __init__(self, table: bytes | None):
        arrays = decompress(table) if table else np.zeros((7, 0), np.int64)
        contexts, self._kinds, words, codes, self._counts, probs, prob_codes = arrays
        pair_states = np.repeat(np.arange(len(contexts)), self._kinds)
        self._contexts = pd.Index(contexts)
        self._pairs = pd.Index(words[codes] ^ pair_states)
        self._totals = np.bincount(pair_states, self._counts)
        self._at_anchor = probs.view(float)[prob_codes]

    def gains(self, histories: list[np.ndarray], contexts: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio between its longest state and its anchor in ``contexts``."""
        active = np.arange(len(contexts))
        ratios = np.ones(len(contexts))
        anchor_probs = np.ones(len(contexts))
        for step, prev_words in enumerate(histories[1:]):
            contexts = extend_context_hashes(contexts, prev_words[active])
            states = self._contexts.get_indexer(contexts)
            matched = np.flatnonzero(states >= 0)
            active = active[matched]
            states = states[matched]
            contexts = contexts[matched]
            pairs = self._pairs.get_indexer(histories[0][active] ^ states)
            seen = np.flatnonzero(pairs >= 0)
            if step == 0:
                anchor_probs[active[seen]] = self._at_anchor[pairs[seen]]
            mass = DISCOUNT * self._kinds[states] * ratios[active]
            mass[seen] += (self._counts[pairs[seen]] - DISCOUNT) / anchor_probs[
                active[seen]
            ]
            ratios[active] = mass / self._totals[states]
        return np.log10(ratios)


def grow_branches(
    routed: DataFrame,
    next_words: DataFrame,
    head: pd.DataFrame,
    trunk: Trunk,
    layout: TokenLayout,
    max_depth: int,
    min_divergence: float,
    num_tasks: int,
) -> list[DataFrame]:
    """Evaluate contexts in rounds, staging one serialized ``Branches`` ``table`` per bucket in each round.

    A token's anchor probabilities come from the broadcast ``head`` if present, otherwise from a shuffled lookup in
    ``next_words``. Each row also lists the ``anchors`` of the retained states and the number of ``states`` per depth.
    """
    width = max_depth + 1
    schema = to_arrow_schema(StructType.fromDDL(_BRANCH_SCHEMA))
    head_broadcast = routed.sparkSession.sparkContext.broadcast(head)

    def merge_tokens(frequent: pa.Table, rare: pa.Table) -> list[np.ndarray]:
        head = head_broadcast.value
        histories, anchors = layout.receive(frequent, width, trunk.number_type)
        head_idx = head.index.get_indexer(histories[0] ^ anchors)
        head_fields = (
            *histories,
            anchors,
            head.probability.to_numpy()[head_idx],
            head.left_out.to_numpy()[head_idx],
        )
        histories, *fields = layout.receive(rare, width, trunk.number_type, "f8", "f8")
        return list(map(np.append, head_fields, [*histories, *fields]))

    def evaluate_bucket(frequent: pa.Table, rare: pa.Table) -> pa.Table:
        *histories, anchors, anchor_probs, loo_probs = merge_tokens(frequent, rare)
        contexts = trunk.contexts.to_numpy().take(anchors)
        table, example_tokens, steps = _select_states(
            histories, contexts, anchor_probs, loo_probs, min_divergence
        )
        bucket = (frequent if len(frequent) else rare)["bucket"][:1]
        anchors = anchors[example_tokens]
        summary = [np.unique(anchors).tolist()], [
            np.bincount(trunk.depths[anchors] + steps).tolist()
        ]
        return pa.table([bucket, [table], *summary], schema=schema)

    def partition_by_branch(_: pa.Table, *tokens: np.ndarray) -> dict:
        return layout.deal_encoded(*tokens)

    def run_round(turn: int) -> DataFrame:
        partition_args = trunk, layout, turn, max_depth
        frequent_df, rare_df = (
            map_rows(routed, _partition_tokens, BLOCK_SCHEMA, *partition_args, in_head)
            for in_head in (True, False)
        )
        enriched_df = lookup_in_buckets(
            rare_df,
            next_words,
            num_tasks,
            NextWordCounts,
            _attach_anchor_probabilities,
            partition_by_branch,
            BLOCK_SCHEMA,
            trunk,
            layout,
            width,
        )
        return (
            frequent_df.groupBy("bucket")
            .cogroup(enriched_df.groupBy("bucket"))
            .applyInArrow(evaluate_bucket, _BRANCH_SCHEMA)
        )

    branch_dfs = [
        stage(run_round(turn), **PACKED_WRITE_OPTIONS)
        for turn in range(NUM_ROUNDS if max_depth else 0)
    ]
    head_broadcast.destroy()
    return branch_dfs


def _partition_tokens(
    row: dict,
    trunk: Trunk,
    layout: TokenLayout,
    turn: int,
    max_depth: int,
    in_head: bool,
) -> dict:
    chunk = RoutedChunk(row["tokens"], layout)
    positions = chunk.of_turn(turn)
    positions = positions[np.flatnonzero(chunk.in_head[positions] == in_head)]
    anchors = chunk.anchors(positions, trunk)
    hashes = (
        chunk.branches(positions, anchors, trunk) if in_head else chunk.words(positions)
    )
    return layout.deal_encoded(hashes, *chunk.histories(positions, max_depth), anchors)


def _attach_anchor_probabilities(
    blocks: pa.RecordBatch,
    seen: NextWordCounts,
    trunk: Trunk,
    layout: TokenLayout,
    width: int,
) -> tuple:
    codes, rare, anchors = unpack_encoded_blocks(blocks, width, trunk.number_type)
    words, prev_words, *_ = layout.decode(codes, rare).T
    path = list(seen.along_paths(seen.words.get_indexer(words), anchors, trunk))
    branch_hashes = extend_context_hashes(
        trunk.contexts.to_numpy().take(anchors), prev_words
    )
    return (
        branch_hashes,
        codes,
        rare,
        anchors,
        smoothed_probabilities(path, trunk),
        smoothed_probabilities(path, trunk, 1),
    )


def _select_states(
    histories: list[np.ndarray],
    hashes: np.ndarray,
    anchor_probs: np.ndarray,
    loo_probs: np.ndarray,
    min_divergence: float,
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a bucket's serialized table and, per retained state, an example token and its depth below the anchor.

    Contexts are extended from the anchor ``hashes``. A context is retained, along with its ancestors, if its
    leave-one-out (LOO) divergence is at least ``min_divergence`` nats.
    """
    words = histories[0]
    active = np.arange(len(hashes))
    levels = []
    for prev_words in histories[1:]:
        extendable = np.flatnonzero(prev_words[active] != 0)
        active = active[extendable]
        states, contexts = pd.factorize(
            extend_context_hashes(hashes[extendable], prev_words[active])
        )
        totals = np.bincount(states)
        is_repeated = totals >= 2
        candidates = np.flatnonzero(is_repeated[states])
        active = active[candidates]
        states = (is_repeated.cumsum() - 1)[states[candidates]]
        contexts = contexts.compress(is_repeated)
        totals = totals.compress(is_repeated)
        hashes = contexts[states]
        pairs, pair_keys = pd.factorize(words[active] ^ states)
        counts = np.bincount(pairs)
        token_idx = np.empty(len(pair_keys), int)
        token_idx[pairs] = active
        pair_states = pair_keys ^ words[token_idx]
        n_distinct = np.bincount(pair_states)

        pair_loo = (
            np.maximum(counts - 1 - DISCOUNT, 0)
            + DISCOUNT
            * (n_distinct[pair_states] - (counts == 1))
            * loo_probs[token_idx]
        )
        pair_loo /= totals[pair_states] - 1
        log_ratios = np.bincount(
            pair_states, counts * np.log(pair_loo / loo_probs[token_idx]), len(contexts)
        )
        retained = (log_ratios / totals).round(9) >= min_divergence
        loo_probs[active] = pair_loo[pairs]
        levels.append(
            (
                active,
                states,
                retained,
                contexts,
                n_distinct,
                pair_states,
                token_idx,
                counts,
            )
        )

    in_retained_state = np.zeros(len(words), bool)
    results = []
    for step, (
        active,
        states,
        retained,
        contexts,
        n_distinct,
        pair_states,
        token_idx,
        counts,
    ) in reversed([*enumerate(levels, 1)]):
        retained[states[in_retained_state[active]]] = True
        in_retained_state[active] = retained[states]
        pair_idx = np.flatnonzero(retained[pair_states])
        pair_idx = pair_idx[np.argsort(pair_states[pair_idx])]
        results.append(
            (
                contexts[retained],
                n_distinct[retained],
                np.full(retained.sum(), step),
                token_idx[pair_idx],
                counts[pair_idx],
            )
        )
    contexts, n_distinct, steps, token_idx, counts = map(
        np.concatenate, zip(*reversed(results))
    )
    codes, vocabulary = factorize(words[token_idx])
    # Every next word of a deeper state also occurs in its branch, so only branch-level pairs need a probability.
    prob_codes, probs = factorize(
        anchor_probs[token_idx[: n_distinct[steps == 1].sum()]]
    )
    table = compress(
        contexts,
        n_distinct,
        vocabulary,
        codes,
        counts,
        probs.view(np.int64),
        prob_codes,
    )
    return table, token_idx[n_distinct.cumsum() - n_distinct], steps
