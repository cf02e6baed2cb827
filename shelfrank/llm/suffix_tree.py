"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A state is a context of up to ``max_depth`` words, and its parent is the same context without its oldest word. The
root is a unigram model with additive smoothing. Every other state discounts its counts and assigns the freed
probability mass to its parent's distribution. A token is scored in the longest state that is a suffix of its history.

Only the frequent contexts (the ``trunk``) are broadcast. The rest (the ``branches``) are evaluated and looked up by
hash. A token's log probability is its trunk log probability plus a gain from its branch. Scoring therefore joins the
tokens with both and sums the results per text.
"""

from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.branches import Branches, grow_branches
from shelfrank.llm.documents import (
    KEY,
    keeps_only_result,
    select_keyed_texts,
    map_batches,
    explode_copies,
    sanitized_text,
)
from shelfrank.llm.routes import RoutedChunk, route_chunk
from shelfrank.llm.token_blocks import (
    BLOCK_SCHEMA,
    PACKED_WRITE_OPTIONS,
    TokenChunk,
    TokenLayout,
    concat_results,
    lookup_in_buckets,
    decompress,
    from_blocks,
    map_rows,
    tasks_for_tokens,
    to_blocks,
)
from shelfrank.llm.trunk import (
    ADDED_COUNT,
    DISCOUNT,
    ROOT,
    NextWordCounts,
    Trunk,
    count_next_words,
    compute_divergences,
    find_trunk,
    collect_frequent_pairs,
    smoothed_probabilities,
)
from shelfrank.session import releasing_shuffles
from shelfrank.staging import stage, staged_briefly

__all__ = ["ADDED_COUNT", "DISCOUNT", "SuffixTree", "score", "train"]

_MAX_BROADCAST_PAIRS = 200_000

# A text is identified by its chunk id and a two-byte row index within the chunk.
_TEXTS_PER_CHUNK = 2**16

_SUM_TYPES = {"n_known": "long", "base_score": "double", "score": "double"}
_SCORED_CHUNK_SCHEMA = (
    "tokens binary, size long, doc_id array<long>, text_hash array<int>, "
    "n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"
)


@dataclass(frozen=True)
class SuffixTree:
    """A trained model: the ``trunk``, its distributed ``next_words``, and one branch table per round in ``grown``.

    ``retained`` flags the trunk states left after pruning, and ``open`` flags those that anchor a retained branch.
    """

    trunk: Trunk
    retained: np.ndarray
    open: np.ndarray
    next_words: DataFrame
    grown: list[DataFrame]
    layout: TokenLayout
    max_depth: int
    tokens: int
    distinct_tokens: int

    def states_per_depth(self) -> Counter:
        counts = Counter(self.trunk.depths[self.retained].tolist())
        for branch_df in self.grown:
            counts += Counter(
                dict(
                    branch_df.select(F.posexplode("states"))
                    .groupBy("pos")
                    .sum("col")
                    .collect()
                )
            )
        return counts


def train(
    docs: DataFrame,
    max_depth: int = 3,
    broadcast_share: float = 1e-4,
    min_divergence: float = 0.05,
) -> SuffixTree:
    """Train a suffix tree on all rows, without deduplication.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets an end marker, so a null or empty text
    has one token. Every context that occurs at least twice is evaluated, regardless of corpus size.
    It is retained, together with its suffixes, if its distribution diverges from its parent's by at least
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, because sparse counts would otherwise
    always appear to diverge. Empty input produces a root-only tree with an empty vocabulary.

    Contexts that precede at least ``broadcast_share`` of all tokens are broadcast. This does not affect scores.
    """
    if not 0 < broadcast_share <= 1:
        raise ValueError("broadcast_share must be above 0 and at most 1")
    tokenized_df = map_batches(
        docs.select(sanitized_text()), _tokenize_batch, "tokens binary, size long"
    )
    with releasing_shuffles(docs.sparkSession), ExitStack() as stack:
        with staged_briefly(tokenized_df, **PACKED_WRITE_OPTIONS) as chunks_df:
            num_tokens = chunks_df.agg(F.sum("size")).first()[0] or 0
            num_tasks = tasks_for_tokens(docs.sparkSession, num_tokens)
            chunks_df = chunks_df.select("tokens").coalesce(num_tasks)
            trunk, layout = find_trunk(
                chunks_df, num_tokens, max_depth, broadcast_share
            ), TokenLayout.of(docs.sparkSession, num_tokens)
            next_words = count_next_words(chunks_df, trunk, layout)
            columns = "state", "count", "probability", "left_out"
            head = collect_frequent_pairs(
                next_words,
                trunk,
                np.ones(len(trunk), bool),
                _MAX_BROADCAST_PAIRS,
                *columns,
            )
            layout = layout.with_common(
                head[head.state == ROOT]
                .sort_values("count", ascending=False)
                .index.to_numpy()
            )
            head = head.drop(columns=["state", "count"])
            routed_df = map_rows(
                chunks_df,
                _route_row,
                "tokens binary",
                head.index,
                trunk,
                layout,
                max_depth,
            )
            routed_df = stack.enter_context(
                staged_briefly(routed_df, **PACKED_WRITE_OPTIONS)
            ).coalesce(num_tasks)
        branch_dfs = grow_branches(
            routed_df,
            next_words,
            head,
            trunk,
            layout,
            max_depth,
            min_divergence,
            num_tasks,
        )
        retained = compute_divergences(next_words, trunk) >= min_divergence

    anchors = [
        row[0]
        for branch_df in branch_dfs
        for row in branch_df.select(F.explode("anchors")).distinct().collect()
    ]
    retained[[ROOT, *anchors]] = True
    for _ in range(max_depth):
        retained[trunk.parents[retained]] = True
    is_open = np.isin(np.arange(len(trunk)), anchors)
    return SuffixTree(
        trunk,
        retained,
        is_open,
        next_words,
        branch_dfs,
        layout,
        max_depth,
        num_tokens,
        int(trunk.kinds[ROOT]),
    )


@keeps_only_result
def score(
    docs: DataFrame, tree: SuffixTree, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score`` per row.

    ``base_score`` uses only the root unigram model. All out-of-vocabulary words share one symbol. A null or empty
    text is scored as a single end marker, and long texts are not truncated. Duplicate rows get identical results,
    other columns are ignored, and empty input returns no rows.

    Up to ``broadcast_rows`` of the trunk's most frequent (state, word) pairs are broadcast and aggregated map-side.
    Only the rarer pairs are shuffled to join the rest of the table, so frequent words do not become hot keys.
    """
    trunk = tree.trunk
    layout = tree.layout
    metric_cols = ["n_tokens", *_SUM_TYPES]
    head = collect_frequent_pairs(
        tree.next_words, trunk, tree.retained, broadcast_rows, "base", "probability"
    )
    states = trunk.longest_suffixes(tree.retained)
    block_schema = f"{BLOCK_SCHEMA}, chunk long"
    head_broadcast = docs.sparkSession.sparkContext.broadcast(np.log10(head))

    def tokenize_and_score(batch: pa.RecordBatch, *values: object) -> dict:
        return concat_results(
            [
                _score_frequent_pairs(part, head_broadcast.value, *values)
                for part in _slice_batch(batch)
            ]
        )

    scored_df = map_batches(
        select_keyed_texts(docs),
        tokenize_and_score,
        _SCORED_CHUNK_SCHEMA,
        states,
        tree.open,
        trunk,
        layout,
    )
    keyed_df = stage(
        scored_df.withColumn("chunk", F.monotonically_increasing_id()),
        **PACKED_WRITE_OPTIONS,
    )
    head_broadcast.destroy()
    num_tasks = tasks_for_tokens(
        docs.sparkSession, keyed_df.agg(F.sum("size")).first()[0] or 0
    )
    chunks_df = keyed_df.select("chunk", "tokens").coalesce(num_tasks)

    rare_pairs_df = map_rows(
        chunks_df, _partition_rare_pairs, block_schema, trunk, layout, states
    )
    partial_dfs = [
        _score_buckets(
            rare_pairs_df,
            tree.next_words,
            num_tasks,
            NextWordCounts,
            _score_in_trunk,
            list(_SUM_TYPES),
            trunk,
            layout,
        )
    ]
    for round_idx, branch_df in enumerate(tree.grown):
        branch_tokens_df = map_rows(
            chunks_df,
            _partition_branch_tokens,
            block_schema,
            trunk,
            layout,
            round_idx,
            tree.max_depth,
        )
        gains_df = _score_buckets(
            branch_tokens_df,
            branch_df,
            num_tasks,
            Branches,
            _score_in_branches,
            ["score"],
            trunk,
            layout,
            tree.max_depth,
        )
        partial_dfs.append(gains_df)
    head_scores_df = keyed_df.select(
        "chunk", F.posexplode(F.arrays_zip(*KEY, *metric_cols)).alias("row", "text")
    )
    partial_dfs.append(head_scores_df.select("chunk", "row", "text.*"))

    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
    )
    text_scores_df = combined_df.groupBy("chunk", "row").agg(
        *(F.max(name).alias(name) for name in KEY),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    # Floating-point summation order can differ between duplicate rows, so use one result for all of them.
    deduplicated_df = text_scores_df.groupBy(KEY).agg(
        *(F.max(name).alias(name) for name in metric_cols), F.count("*").alias("copies")
    )
    return explode_copies(deduplicated_df.drop("text_hash"))


def _score_buckets(
    blocks: DataFrame,
    tables: DataFrame,
    num_tasks: int,
    table_cls: type,
    score_fn: Callable,
    sum_cols: list[str],
    *shared_args: object,
) -> DataFrame:
    """Score the partitioned tokens in their buckets, and stage the sums of ``sum_cols`` per ``chunk`` and ``row``."""
    record_dtype = np.dtype(
        [("row", "u2"), *((name, _SUM_TYPES[name]) for name in sum_cols)]
    )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        records = from_blocks(partials["block"], record_dtype)
        rows = np.flatnonzero(np.bincount(records["row"]))
        totals = {
            name: np.bincount(records["row"], records[name])[rows].astype(
                record_dtype[name]
            )
            for name in sum_cols
        }
        return pa.table(
            {"chunk": pa.repeat(partials["chunk"][0], len(rows)), "row": rows} | totals
        )

    partials_df = lookup_in_buckets(
        blocks,
        tables,
        num_tasks,
        table_cls,
        score_fn,
        _sum_per_text,
        "chunk long, block binary",
        *shared_args,
    )
    return stage(
        partials_df.groupBy("chunk").applyInArrow(
            merge_partial_sums, _sum_schema(sum_cols)
        )
    )


def _sum_schema(sum_cols: list[str]) -> str:
    return ", ".join(
        ["chunk long", "row long", *(f"{name} {_SUM_TYPES[name]}" for name in sum_cols)]
    )


def _slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, _TEXTS_PER_CHUNK)
        for start in range(0, len(batch), _TEXTS_PER_CHUNK)
    ]


def _tokenize_batch(batch: pa.RecordBatch) -> dict:
    chunks = [TokenChunk.split(part["text"]) for part in _slice_batch(batch)]
    return {
        "tokens": [chunk.pack() for chunk in chunks],
        "size": [len(chunk.codes) for chunk in chunks],
    }


def _route_row(
    row: dict, head: pd.Index, trunk: Trunk, layout: TokenLayout, max_depth: int
) -> dict:
    chunk = TokenChunk(*decompress(row["tokens"]))
    anchors = trunk.anchors(chunk)
    in_head = head.get_indexer(chunk.hashes.take(chunk.codes) ^ anchors) >= 0
    return {
        "tokens": [
            route_chunk(
                chunk, anchors, in_head, trunk.depths < max_depth, trunk, layout
            )
        ]
    }


def _score_frequent_pairs(
    batch: pa.RecordBatch,
    head: pd.DataFrame,
    states: np.ndarray,
    is_open: np.ndarray,
    trunk: Trunk,
    layout: TokenLayout,
) -> dict:
    """Return one row with the batch's routed chunk and arrays of per-text keys and sums over the pairs in ``head``."""
    chunk = TokenChunk.split(batch["text"])
    anchors = trunk.anchors(chunk)
    head_indices = head.index.get_indexer(
        chunk.hashes.take(chunk.codes) ^ states.take(anchors)
    )
    in_head = head_indices >= 0
    known_counts = np.add.reduceat(
        in_head, chunk.counts.cumsum() - chunk.counts, dtype=np.int64
    )
    rows = np.repeat(np.arange(len(batch)), known_counts)
    head_indices = head_indices[in_head]
    per_text_arrays = {name: batch[name] for name in KEY} | {
        "n_tokens": chunk.counts,
        "n_known": known_counts,
        "base_score": np.bincount(
            rows, head.base.to_numpy()[head_indices], len(batch)
        ).astype(float),
        "score": np.bincount(
            rows, head.probability.to_numpy()[head_indices], len(batch)
        ).astype(float),
    }
    row = {
        "tokens": [route_chunk(chunk, anchors, in_head, is_open, trunk, layout)],
        "size": [len(chunk.codes)],
    }
    return row | {
        name: pa.ListArray.from_arrays([0, len(batch)], values)
        for name, values in per_text_arrays.items()
    }


def _partition_rare_pairs(
    row: dict, trunk: Trunk, layout: TokenLayout, states: np.ndarray
) -> dict:
    chunk = RoutedChunk(row["tokens"], layout)
    indices = np.flatnonzero(~chunk.in_head)
    fields = states.take(chunk.anchors(indices, trunk)), chunk.rows(indices)
    return _with_chunk_id(
        layout.deal_encoded(
            chunk.words(indices), *chunk.histories(indices, 0), *fields
        ),
        row,
    )


def _partition_branch_tokens(
    row: dict, trunk: Trunk, layout: TokenLayout, turn: int, max_depth: int
) -> dict:
    chunk = RoutedChunk(row["tokens"], layout)
    indices = chunk.of_turn(turn)
    anchors = chunk.anchors(indices, trunk)
    branches = chunk.branches(indices, anchors, trunk)
    return _with_chunk_id(
        layout.deal_encoded(
            branches, *chunk.histories(indices, max_depth), anchors, chunk.rows(indices)
        ),
        row,
    )


def _with_chunk_id(blocks: dict, row: dict) -> dict:
    return blocks | {"chunk": np.full(len(blocks["bucket"]), row["chunk"])}


def _score_in_trunk(
    blocks: pa.RecordBatch, seen: NextWordCounts, trunk: Trunk, layout: TokenLayout
) -> tuple:
    (words,), states, rows = layout.receive(blocks, 1, trunk.number_type, "u2")
    path = list(seen.along_paths(seen.words.get_indexer(words), states, trunk))
    _, _, counts = path[0]
    base_scores, trunk_scores = (
        np.log10(smoothed_probabilities(subpath, trunk)) for subpath in (path[:1], path)
    )
    return rows, np.sign(counts), base_scores, trunk_scores


def _score_in_branches(
    blocks: pa.RecordBatch,
    grown: Branches,
    trunk: Trunk,
    layout: TokenLayout,
    max_depth: int,
) -> tuple:
    histories, anchors, rows = layout.receive(
        blocks, max_depth + 1, trunk.number_type, "u2"
    )
    return rows, grown.gains(histories, trunk.contexts.to_numpy().take(anchors))


def _sum_per_text(blocks: pa.Table, rows: np.ndarray, *values: np.ndarray) -> dict:
    """Sum token values per text, returning one block of partial sums for each input block."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(blocks["block"]), dtype=np.int64)
    )
    token_offsets = (
        byte_offsets // (byte_offsets[-1] // len(rows)) if len(rows) else byte_offsets
    )
    is_run_start = np.diff(rows, prepend=-1) != 0
    is_run_start[token_offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    records = np.rec.fromarrays(
        [rows[starts], *(np.add.reduceat(column, starts) for column in values)]
    )
    return {
        "chunk": blocks["chunk"].combine_chunks(),
        "block": to_blocks(records, starts.searchsorted(token_offsets)),
    }
