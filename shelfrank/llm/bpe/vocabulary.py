"""Array-backed byte-level BPE vocabulary with three encoding steps: greedy matching, verification and exact merging.

Words are passed as concatenated bytes plus boundary offsets. Tokens are returned with their starting byte
offsets.
"""

import heapq
import json
from os import PathLike
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.llm.bpe.pieces import character_classes
from shelfrank.llm.words import concat_ranges, string_bytes
from shelfrank.operators.batches import run_starts

_NO_MERGE = np.iinfo(np.int32).max

# Vectorized merging rescans a word for every merge, so longer words use a heap. Both produce the same tokens.
_MAX_VECTORIZED_BYTES = 512


class Vocabulary:
    """Vocabulary loaded from a ``tokenizers`` JSON file. Rejects tokenizers other than plain byte-level BPE."""

    def __init__(self, path: str | PathLike):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        bytes_by_id = {
            i: added.get(i) or bytes(map(alphabet.get, token))
            for token, i in ids.items()
        } | added
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs], int
        ).reshape(-1, 3)

        self.added = list(added.values())
        self.classes = character_classes()
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ids[character] for character in sorted(alphabet, key=alphabet.get)]
        )
        self._left, self._right, self._merged = merges.T
        self._pairs = pd.Index(self._left * len(self.spellings) + self._right)
        self._made_by = np.full(len(self.spellings), -1)
        self._made_by[self._merged] = ranks = np.arange(len(merges))
        if np.any(self._made_by[self._merged] != ranks) or np.any(
            self._made_by[merges[:, :2]] >= ranks[:, None]
        ):
            raise ValueError(
                "every token must come from one merge, which follows the merges of its parts"
            )

        # A token whose bytes do not encode back to it is unreachable, so exclude it from the trie.
        data, bounds = string_bytes(self.spellings)
        offsets, tokens = self.merge_exactly(data, bounds[:-1], np.diff(bounds))
        self._build_trie(
            {
                i: bytes_by_id[i]
                for i in [*tokens[bounds[tokens] == offsets].tolist(), *added]
            }
        )

    def propose(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word from left to right by greedy longest match."""
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        longest_match = np.empty(len(data), int)
        match_ends = np.empty(len(data), int)
        start = cursor = np.arange(len(data))
        node = np.full(len(data), -1)
        while len(start):
            node = self._edges.get_indexer(node * 256 + data[cursor])
            cursor = cursor + 1
            token = self._node_tokens[node]
            matched = np.flatnonzero(token >= 0)
            longest_match[start[matched]], match_ends[start[matched]] = (
                token[matched],
                cursor[matched],
            )
            active = np.flatnonzero((node >= 0) & (cursor < word_ends[start]))
            start = start[active]
            cursor = cursor[active]
            node = node[active]

        is_token_start = np.zeros(len(data), bool)
        start = bounds[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_ends[start[match_ends[start] < word_ends[start]]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's bytes encode back to that pair. A sequence is valid if all adjacent pairs are.

        Undo the merges that built the two tokens in reverse order. The pair is invalid if, at any step, the
        subtokens on either side of the boundary have a merge that would have been applied first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _NO_MERGE
        while len(pair_idx):
            has_conflict = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[has_conflict]] = False
            active = np.flatnonzero(
                ~has_conflict
                & (np.maximum(self._made_by[left], self._made_by[right]) >= 0)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def merge_exactly(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with exact BPE: start from single bytes and repeatedly merge the leftmost lowest-rank pair."""
        is_short = sizes <= _MAX_VECTORIZED_BYTES
        results = self._merge_in_lockstep(data, starts[is_short], sizes[is_short])
        results += [
            self._merge_by_heap(data, start, size)
            for start, size in zip(starts[~is_short], sizes[~is_short])
        ]
        return tuple(np.concatenate([np.empty((2, 0), int), *results], axis=1))

    def _merge_in_lockstep(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        offsets = concat_ranges(starts, sizes)
        word_ids = np.repeat(starts, sizes)
        results = []
        tokens = self._byte_ids[data[offsets]]
        while len(offsets):
            word_starts = run_starts(word_ids)
            ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), _NO_MERGE)
            ranks[word_starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(offsets)),
            )
            active = min_ranks != _NO_MERGE
            results.append(np.stack([offsets[~active], tokens[~active]]))

            # When occurrences of a pair overlap, as in "aaa", merge every other one.
            idx = np.flatnonzero(active & (ranks == min_ranks))
            idx = idx[
                (
                    idx
                    - np.maximum.accumulate(
                        np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
                    )
                )
                % 2
                == 0
            ]
            tokens[idx], active[idx + 1] = self._merged[ranks[idx]], False
            offsets = offsets[active]
            word_ids = word_ids[active]
            tokens = tokens[active]
        return results

    def _merge_by_heap(self, data: np.ndarray, start: int, size: int) -> np.ndarray:
        tokens = self._byte_ids[data[start : start + size]]
        heap = sorted(zip(self._ranks(tokens[:-1], tokens[1:]).tolist(), range(size)))
        tokens, prev_pos, next_pos = (
            [*tokens.tolist(), -1],
            list(range(-1, size)),
            list(range(1, size + 2)),
        )
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if (
                tokens[pos] != self._left[rank]
                or tokens[next_pos[pos]] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                pair_key = tokens[left] * len(self.spellings) + tokens[right]
                if min(tokens[left], tokens[right]) >= 0 and pair_key in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair_key), left))
        return np.array(
            [(start + pos, token) for pos, token in enumerate(tokens) if token >= 0]
        ).T

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self.spellings) + right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _build_trie(self, bytes_by_id: dict[int, bytes]) -> None:
        """Build the token trie. A node's id is the index of its incoming edge; the root is -1 and holds no token."""
        edges, token_by_node = {}, {}
        for token_id, token_bytes in bytes_by_id.items():
            node = -1
            for byte in token_bytes:
                node = edges.setdefault(node * 256 + byte, len(edges))
            token_by_node[node] = token_id
        self._edges = pd.Index(list(edges))
        self._node_tokens = np.array(
            [token_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "dropout or skipped merges": model.get("dropout") or model.get("ignore_merges"),
        "word affixes": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "conditions on added tokens": any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )
