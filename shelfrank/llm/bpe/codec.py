"""Encode text to token ids and decode it back. Both are row-wise transformations, so neither needs a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bpe.pieces import find_word_starts
from shelfrank.llm.bpe.vocabulary import Vocabulary
from shelfrank.llm.documents import select_keyed_texts, map_batches
from shelfrank.llm.words import strings_from_bytes, concat_ranges, string_bytes

_ENCODED = "doc_id long, token_ids array<int>, n_merged_words long"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_merged_words`` for every row, including duplicates.

    Each distinct word in a batch is tokenized by greedy longest match, then every adjacent token pair is verified.
    Only words with an invalid pair fall back to exact BPE merging; ``n_merged_words`` counts those. The ids match
    the ``tokenizers`` library. Null or empty text yields no tokens, nothing is truncated, and added tokens such as
    the end-of-text marker are recognised anywhere in the text. Merges of equal rank are applied leftmost
    first. Extra columns are ignored, and empty input yields no rows.
    """
    return map_batches(
        select_keyed_texts(docs).drop("text_hash"), _encode_batch, _ENCODED, vocabulary
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Treat null arrays as empty, skip null and unknown ids, and replace invalid UTF-8."""
    token_bytes = vocabulary.spellings

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(id_lists, token_bytes)

    return decoded(token_ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``encode`` columns plus the ``decoded`` text and ``packed_ids`` for memory mapping during training.

    Packed ids are little-endian unsigned 32-bit integers. This uses one Python worker per task, whereas ``encode``
    followed by ``decode`` uses two.
    """
    schema = f"{_ENCODED}, decoded string, packed_ids binary"
    return map_batches(
        select_keyed_texts(docs).drop("text_hash"),
        _round_trip_batch,
        schema,
        vocabulary,
    )


def _round_trip_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    encoded = _encode_batch(batch, vocabulary)
    ids, bounds = _flatten(encoded["token_ids"])
    packed = strings_from_bytes(ids.astype("<u4").view(np.uint8), 4 * bounds)
    return encoded | {
        "decoded": _decode_lists(encoded["token_ids"], vocabulary.spellings),
        "packed_ids": packed,
    }


def _decode_lists(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, bounds = _flatten(id_lists)
    in_vocab = (ids >= 0) & (ids < len(token_bytes))
    data, offsets = string_bytes(token_bytes.take(ids[in_vocab]))
    texts = strings_from_bytes(
        data, offsets[_running_sum(in_vocab)[bounds]]
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    data, text_bounds = string_bytes(batch["text"])
    word_starts = find_word_starts(
        data, text_bounds, vocabulary.classes, vocabulary.added
    )
    words = pc.dictionary_encode(
        strings_from_bytes(data, np.append(word_starts, len(data)))
    )
    tokens, token_bounds, needs_fallback = _encode_words(
        *string_bytes(words.dictionary), vocabulary
    )

    word_ids = np.asarray(words.indices)
    doc_word_bounds = np.searchsorted(word_starts, text_bounds)
    token_counts = np.diff(token_bounds)[word_ids]
    ids = tokens[concat_ranges(token_bounds[word_ids], token_counts)]
    return {
        "doc_id": batch["doc_id"],
        "token_ids": pa.ListArray.from_arrays(
            _running_sum(token_counts)[doc_word_bounds].astype(np.int32), ids
        ),
        "n_merged_words": np.diff(
            _running_sum(needs_fallback[word_ids])[doc_word_bounds]
        ),
    }


def _encode_words(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return flattened token ids, per-word token boundaries and a mask of words that fell back to exact merging."""
    lengths = np.diff(bounds)
    offsets, proposed = vocabulary.propose(data, bounds)
    word_ids = np.repeat(np.arange(len(lengths)), lengths)[offsets]
    pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
    needs_fallback = np.zeros(len(lengths), bool)
    needs_fallback[
        word_ids[
            pair_idx[~vocabulary.compatible(proposed[pair_idx], proposed[pair_idx + 1])]
        ]
    ] = True

    token_by_offset = np.full(len(data), -1, np.int32)
    token_by_offset[offsets] = np.where(needs_fallback[word_ids], -1, proposed)
    offsets, merged = vocabulary.merge_exactly(
        data, bounds[:-1][needs_fallback], lengths[needs_fallback]
    )
    token_by_offset[offsets] = merged
    is_token_start = token_by_offset >= 0
    return (
        token_by_offset[is_token_start],
        _running_sum(is_token_start)[bounds],
        needs_fallback,
    )


def _flatten(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(id_lists).fill_null(0)
    return np.asarray(id_lists.flatten().fill_null(-1)), _running_sum(
        np.asarray(lengths)
    )


def _running_sum(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
