"""Vectorized tokenization of text batches into NumPy arrays, so tasks never loop over words in Python."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Any odd number has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class Words:
    """Dictionary-encoded words in text order: ``codes`` index into ``distinct``, and ``counts`` holds words per text."""

    def __init__(self, distinct: pa.Array, codes: np.ndarray, counts: np.ndarray):
        self.distinct = distinct
        self.codes = codes
        self.counts = counts
        self.starts = np.cumsum(counts) - counts

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = pc.dictionary_encode(tokens.filter(is_nonempty))
        counts = np.bincount(
            np.asarray(pc.list_parent_indices(token_lists).filter(is_nonempty)),
            minlength=len(texts),
        )
        return cls(encoded.dictionary, np.asarray(encoded.indices), counts)

    def normalized(
        self,
        is_plain: Callable[[pa.Array], pa.Array],
        replacements: Sequence[tuple[str, str]],
    ) -> Words:
        """Lowercase the words, apply regex replacements to those that fail ``is_plain``, and split them again."""
        lowered = pc.utf8_lower(self.distinct)
        needs_rewrite = pc.invert(is_plain(lowered))
        rewritten = lowered.filter(needs_rewrite)
        for pattern, replacement in replacements:
            rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
        parts = Words.split(pc.replace_with_mask(lowered, needs_rewrite, rewritten))
        parts_per_word = parts.counts[self.codes]
        codes = parts.codes[concat_ranges(parts.starts[self.codes], parts_per_word)]
        return Words(parts.distinct, codes, self.sum_per_text(parts_per_word))

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.starts, self.counts)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        return pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        ).view(np.int64)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return prefix_sums[self.starts + self.counts] - prefix_sums[self.starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.starts, np.maximum(self.counts - width + 1, 0))

    def run_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return 64-bit rolling hashes of word spans. A one-word span gets the word's hash, and an empty span gets 0."""
        prefix_sums, inverse_powers = self._rolling
        return (
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        ).view(np.int64)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64)) for base in bases
        )
        return (
            np.insert(
                np.cumsum(self.distinct_hashes.view(np.uint64)[self.codes] * powers),
                0,
                0,
            ),
            inverse_powers,
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word that ``Words.split`` would produce, and the word count per text.

    Bytes are hashed directly from the buffer, eight at a time, to avoid allocating a string per word.
    """
    data, offsets = string_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = _piece_hashes(blocks[starts], lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        _piece_hashes(
            blocks[starts[word_idx] + byte_offsets], lengths[word_idx] - byte_offsets
        ),
    )
    return _splitmix64_finalize(hashes).view(np.int64), np.diff(
        starts.searchsorted(offsets)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``string_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _piece_hashes(blocks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each 8-byte block with its word's remaining byte count, masking out bytes past the end of the word."""
    blocks &= _BYTE_MASKS.take(remaining_bytes, mode="clip")
    blocks += remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
    return _splitmix64_finalize(blocks)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
