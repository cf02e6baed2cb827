r"""Pre-tokenization: split text into words whose boundaries BPE merges never cross.

Boundaries are computed for a whole batch at once from character classes and match the byte-level regex:
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PLANE, _PLANES = 0x10000, 17


def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the same Unicode version as ``tokenizers``."""
    code_points = np.arange(_PLANES * _PLANE, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    classes = np.full((_PLANES, _PLANE), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        splitter = Split(Regex(pattern), "removed", invert=True)
        for plane, characters in zip(classes, code_points.reshape(classes.shape)):
            for _, (start, end) in splitter.pre_tokenize_str(
                characters.tobytes().decode("utf-32-le")
            ):
                plane[start:end] = char_class
    return classes.ravel()


def find_word_starts(
    data: np.ndarray,
    text_bounds: np.ndarray,
    classes: np.ndarray,
    added_tokens: Sequence[bytes],
) -> np.ndarray:
    """Return the starting byte offset of each word in concatenated UTF-8 texts. An added token counts as one word."""
    raw = data.tobytes()
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(data & 0xC0 != 0x80)
    added_spans = np.searchsorted(
        offsets, _find_added_token_spans(raw, text_bounds, added_tokens)
    )
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(offsets, text_bounds)] = True
    is_boundary[added_spans] = True

    char_classes = classes[code_points]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    last_space = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_word_start[last_space] = True
    is_word_start[last_space[code_points[last_space] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    for start, end in added_spans:
        is_word_start[start + 1 : end] = False
    return offsets[is_word_start[:-1]]


def _find_added_token_spans(
    raw: bytes, text_bounds: np.ndarray, added_tokens: Sequence[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in added_tokens if token in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = pairwise(text_bounds) if present_tokens else ()
    return np.array(
        [match.span() for span in text_spans for match in pattern.finditer(raw, *span)],
        int,
    ).reshape(-1, 2)
