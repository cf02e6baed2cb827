"""Detect benchmark contamination in documents with fuzzy word-level matching.

If an item occurs with at most k word edits, at least one of its k+1 segments is unchanged. Exact segment matches
therefore yield all candidate locations, and each is verified with the bit-parallel edit distance of Myers (1999).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    KEY,
    KEY_SCHEMA,
    batch_key,
    join_by_key,
    keeps_only_result,
    select_keyed_texts,
    map_batches,
    sanitized_text,
    without,
)
from shelfrank.llm.words import Words, concat_ranges
from shelfrank.operators.batches import to_lists
from shelfrank.staging import stage, stage_with_metrics

# Split on punctuation, and treat each character as a word in scripts written without spaces.
_NORMALIZATION_RULES = (
    (r"[^\p{L}\p{M}\p{N}]+", " "),
    (r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]", r" \0 "),
)
_ITEM_SCHEMA = "item_id long, words array<long>, pieces array<struct<hash: long, offset: long, width: long>>"
_LEAK_SCHEMA = f"{KEY_SCHEMA}, item_id long, item_words long, edits long, end_word long"


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Return every document span that matches an item (``item_id``, ``text``), with its ``edits`` and ``end_word``.

    Matching ignores case and punctuation. An item of n words may differ by up to ``floor(error_rate * n)`` word
    insertions, deletions or substitutions. Items shorter than ``min_words`` words, including nulls, are skipped to
    avoid false positives. Null and empty documents never match. Duplicate rows and items are reported once. Long
    texts are not truncated, other columns are ignored, and the result is empty if either input is empty.

    To avoid shuffling text, the benchmark is broadcast in blocks of about ``block_words`` words, and the corpus is
    scanned once per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    items = map_batches(items, _segment_items, _ITEM_SCHEMA, error_rate).where(
        F.size("words") >= max(min_words, 1)
    )
    items, metrics = stage_with_metrics(items, words=F.sum(F.size("words")))
    num_blocks = math.ceil((metrics["words"] or 1) / block_words)

    def find_block_leaks(block: int) -> DataFrame:
        index = _SegmentIndex(
            items.where(
                F.pmod(F.xxhash64("item_id", "words"), num_blocks) == block
            ).toArrow()
        )
        return stage(
            map_batches(select_keyed_texts(docs), _match_batch, _LEAK_SCHEMA, index)
        )

    return reduce(DataFrame.union, map(find_block_leaks, range(num_blocks))).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match (``item_id``, ``edits``, ``end_word``) per input row.

    The match columns are null for clean documents. Ties are broken by lowest item id, then by earliest position.
    """
    best_match = F.min(F.struct("edits", "item_id", "end_word")).alias("closest")
    per_item = (
        find_leaks(docs, benchmark, **match_options)
        .groupBy(*KEY, "item_id")
        .agg(best_match)
    )
    per_doc = per_item.groupBy(KEY).agg(
        F.count("*").alias("n_items"), F.min("closest").alias("closest")
    )
    return join_by_key(select_keyed_texts(docs).select(KEY), per_doc, "left").select(
        "doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edits",
        "closest.end_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a benchmark item, preserving all columns."""
    return without(docs, find_leaks(docs, benchmark, **match_options))


def find_closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any span of the text, and the end of the first such span."""
    match_masks = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    edits = len(pattern)
    high_bit = 1 << len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    best = (edits, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = match_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (edits, end))
    return best


class _SegmentIndex:
    """An index over one block of benchmark items, with segments sorted by hash."""

    def __init__(self, items: pa.Table):
        self.item_ids, self.words, segments = (
            items[name].combine_chunks() for name in items.column_names
        )
        self.lengths = np.asarray(pc.list_value_length(self.words), np.int64)
        self.budgets = np.asarray(pc.list_value_length(segments), np.int64) - 1
        hashes, offsets, widths = map(np.asarray, segments.flatten().flatten())
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._offsets = offsets[order]
        self._items = np.asarray(pc.list_parent_indices(segments))[order]
        self._by_width = {
            width: pd.Index(hashes[widths == width]).unique()
            for width in set(widths.tolist())
        }

    def windows(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` for each candidate span, merging overlapping spans.

        Items are processed one at a time, so the positions of a segment shared by many items are stored only once.
        """
        for item, hits in self._hits(words).items():
            row = np.concatenate([words.rows[positions] for positions, _ in hits])
            item_start = np.concatenate(
                [positions - offset for positions, offset in hits]
            )
            order = np.lexsort((item_start, row))
            row, item_start = row[order], item_start[order]
            start = np.maximum(item_start - self.budgets[item], words.starts[row])
            end = np.minimum(
                item_start + self.lengths[item] + self.budgets[item],
                words.starts[row] + words.counts[row],
            )
            is_disjoint = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
            is_first = np.append(True, is_disjoint)
            is_last = np.append(is_disjoint, True)
            yield from zip(
                row[is_first].tolist(),
                repeat(item),
                start[is_first].tolist(),
                end[is_last].tolist(),
            )

    def _hits(self, words: Words) -> dict[int, list[tuple[np.ndarray, int]]]:
        """Map each item to its matching segments, as pairs of match positions and offset within the item."""
        hits = defaultdict(list)
        for width, segment_hashes in self._by_width.items():
            window_starts = words.windows(width)
            window_starts = window_starts[
                segment_hashes.get_indexer(words.run_hashes(window_starts, width)) >= 0
            ]
            window_starts = window_starts[
                np.argsort(words.run_hashes(window_starts, width))
            ]
            hashes, group_starts = np.unique(
                words.run_hashes(window_starts, width), return_index=True
            )
            lows, highs = (
                self._hashes.searchsorted(hashes, side) for side in ("left", "right")
            )
            for positions, low, high in zip(
                np.split(window_starts, group_starts[1:]), lows, highs
            ):
                for item, offset in zip(
                    self._items[low:high].tolist(), self._offsets[low:high].tolist()
                ):
                    hits[item].append((positions, offset))
        return hits


def _tokenize_normalized(texts: pa.Array) -> Words:
    return Words.split(texts).normalized(pc.ascii_is_alnum, _NORMALIZATION_RULES)


def _segment_items(batch: pa.RecordBatch, error_rate: float) -> dict:
    words = _tokenize_normalized(batch["text"])
    num_segments = np.minimum(
        np.floor(np.round(error_rate * words.counts, 9)).astype(np.int64) + 1,
        words.counts,
    )
    item = np.repeat(np.arange(len(batch)), num_segments)
    segment_idx = concat_ranges(np.zeros_like(num_segments), num_segments)
    start, end = (
        bound * words.counts[item] // num_segments[item]
        for bound in (segment_idx, segment_idx + 1)
    )
    fields = [
        words.run_hashes(words.starts[item] + start, end - start),
        start,
        end - start,
    ]
    return {
        "item_id": batch["item_id"],
        "words": to_lists(words.distinct_hashes[words.codes], words.counts),
        "pieces": to_lists(
            pa.StructArray.from_arrays(fields, ["hash", "offset", "width"]),
            num_segments,
        ),
    }


def _match_batch(batch: pa.RecordBatch, index: _SegmentIndex) -> dict:
    words = _tokenize_normalized(batch["text"])
    matches = []
    for row, item, start, end in index.windows(words):
        edits, match_end = find_closest_match(
            index.words[item].as_py(),
            words.distinct_hashes[words.codes[start:end]].tolist(),
        )
        if edits <= index.budgets[item]:
            matches.append((row, item, edits, start + match_end - words.starts[row]))
    rows, items, edits, ends = np.array(matches, np.int64).reshape(-1, 4).T
    leaks = {
        "item_id": index.item_ids.take(items),
        "item_words": index.lengths[items],
        "edits": edits,
    }
    return batch_key(batch.select(KEY).take(rows)) | leaks | {"end_word": ends}
