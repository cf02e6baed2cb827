"""Token chunks with precomputed routing tags.

Every round rescans all chunks. Words, anchors and frequent pairs are therefore looked up once in advance, so each
round only has to filter for its own tokens.
"""

import numpy as np

from shelfrank.llm.token_blocks import (
    RARE_CODE,
    NUM_ROUNDS,
    TokenChunk,
    TokenLayout,
    compress,
    decompress,
    extend_context_hashes,
    select_words,
)
from shelfrank.llm.trunk import Trunk

# A route is a round (or none) plus the in_head flag. A token's tag encodes its route and its anchor depth.
_NUM_ROUTES = 2 * (NUM_ROUNDS + 1)


def route_chunk(
    chunk: TokenChunk,
    anchors: np.ndarray,
    in_head: np.ndarray,
    is_open: np.ndarray,
    trunk: Trunk,
    layout: TokenLayout,
) -> bytes:
    """Serialize a ``RoutedChunk``. A token gets a round if its anchor is open and preceded by a word in the same text.

    That word and the anchor determine the round, so no branch spans rounds and the tokens that follow a frequent
    word are distributed evenly.
    """
    depths = trunk.depths.astype(
        np.min_scalar_type((trunk.max_depth + 1) * _NUM_ROUTES)
    ).take(anchors)
    preceding_codes = chunk.codes.take(np.arange(-1, len(anchors) - 1) - depths)
    word_keys, anchor_keys = (
        (values % NUM_ROUNDS).astype(np.uint8)
        for values in (chunk.hashes >> 32, np.arange(len(trunk)))
    )
    rounds = (
        word_keys.take(preceding_codes) + anchor_keys.take(anchors)
    ) % NUM_ROUNDS + 1
    rounds *= is_open.take(anchors) & (preceding_codes != chunk.codes[-1])
    return compress(
        *layout.encode(chunk.hashes, chunk.codes),
        chunk.counts,
        depths * _NUM_ROUTES + 2 * rounds + in_head
    )


class RoutedChunk:
    """Routed tokens in text order. ``in_head`` flags those whose probability given their anchor is broadcast."""

    def __init__(self, packed: bytes, layout: TokenLayout):
        codes, rare_hashes, self._counts, tags = decompress(packed, widen=False)
        self._layout = layout
        self._depths = tags // _NUM_ROUTES
        self._turns = (tags - self._depths * _NUM_ROUTES) // 2
        self.in_head = (tags & 1) == 1
        # Append a padding code (no word) after the last token.
        self._codes = np.append(codes, np.uint16(0))
        self._rare_words = np.empty(len(codes), np.int64)
        self._rare_words[np.flatnonzero(self._codes == RARE_CODE)] = rare_hashes

    def of_turn(self, round_idx: int) -> np.ndarray:
        return np.flatnonzero(self._turns == round_idx + 1)

    def words(self, indices: np.ndarray) -> np.ndarray:
        return self._layout.decode(
            *select_words(self._codes, self._rare_words, indices)
        )

    def rows(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each given token."""
        return np.repeat(np.arange(len(self._counts), dtype=np.uint16), self._counts)[
            indices
        ]

    def anchors(self, indices: np.ndarray, trunk: Trunk) -> np.ndarray:
        depths = self._depths[indices]
        contexts = np.zeros(len(indices), np.int64)
        for depth in range(1, trunk.max_depth + 1):
            active = np.flatnonzero(depths >= depth)
            contexts[active] = extend_context_hashes(
                contexts[active], self.words(indices[active] - depth)
            )
        return trunk.contexts.get_indexer(contexts).astype(trunk.number_type)

    def branches(
        self, indices: np.ndarray, anchors: np.ndarray, trunk: Trunk
    ) -> np.ndarray:
        """Return the hash of each token's anchor context extended by one word. Tokens must be assigned to a round."""
        return extend_context_hashes(
            trunk.contexts.to_numpy().take(anchors),
            self.words(indices - self._depths[indices] - 1),
        )

    def histories(
        self, indices: np.ndarray, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each token followed by the words before its anchor, back to ``max_depth`` or the start of the text."""
        positions = [indices]
        lookback = self._depths[indices].astype(int)
        padding_idx = len(self._depths)
        in_bounds = np.ones(len(indices), bool)
        is_text_start = np.zeros(padding_idx, bool)
        is_text_start[self._counts.cumsum() - self._counts] = True
        for _ in range(max_depth):
            in_bounds &= (lookback < max_depth) & ~is_text_start.take(
                indices - lookback, mode="clip"
            )
            lookback += 1
            positions.append(np.where(in_bounds, indices - lookback, padding_idx))
        return select_words(self._codes, self._rare_words, np.column_stack(positions))
