"""Compact token arrays, and the binary blocks used to stage and shuffle them in Spark.

Each batch of texts is tokenized once into a chunk. Its tokens are then hash-partitioned into buckets, with one block
per chunk and bucket, to avoid one Spark row per token. Words and contexts are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.documents import map_batches
from shelfrank.llm.words import strings_from_bytes, hash_words, string_bytes
from shelfrank.operators.batches import run_starts
from shelfrank.session import get_compute_parallelism

# Tokens are processed in rounds to limit how much data is shuffled at once.
NUM_ROUNDS = 5

BLOCK_SCHEMA = "bucket int, block binary, rare_words binary"

# Parquet options for large, already compressed rows. Readers and writers buffer one row group at a time.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
}

_TOKENS_PER_BUCKET = 500_000
_END_MARKER = "END"  # Cannot collide with a lowercased word.

# A task holds one chunk or bucket in memory at a time. With far fewer tokens, startup overhead would dominate.
_TOKENS_PER_TASK = 32_000_000

# Common words are encoded in two bytes. Code 0 is reserved for padding, and the highest code for all rare words.
RARE_CODE = 2**16 - 1
MAX_COMMON_WORDS = RARE_CODE - 1


@dataclass(frozen=True)
class TokenChunk:
    """Tokens in text order, dictionary-encoded as ``codes`` into distinct ``hashes``, with ``counts`` per text."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenChunk:
        words, counts = hash_words(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts).cast(pa.string()), _END_MARKER, " "
            )
        )
        codes, hashes = factorize(words)
        return cls(hashes, codes, counts)

    def pack(self) -> bytes:
        return compress(self.hashes, self.codes, self.counts)

    def context_words(self) -> np.ndarray:
        """Return ``hashes`` with the end marker set to 0, so contexts never cross text boundaries."""
        words = self.hashes.copy()
        words[self.codes[-1]] = 0
        return words


@dataclass(frozen=True)
class TokenLayout:
    """Token encoding and partitioning scheme. Training and scoring must use the same layout."""

    buckets: int
    common: pd.Index

    @classmethod
    def of(cls, spark: SparkSession, num_tokens: int) -> TokenLayout:
        return cls(
            max(
                get_compute_parallelism(spark),
                math.ceil(num_tokens / NUM_ROUNDS / _TOKENS_PER_BUCKET),
            ),
            pd.Index([0]),
        )

    def with_common(self, words: np.ndarray) -> TokenLayout:
        return TokenLayout(
            self.buckets, pd.Index(np.append(0, words[:MAX_COMMON_WORDS]))
        )

    def encode(
        self, words: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two-byte codes for the words at ``indices``, and the rare words' hashes in the same order."""
        return select_words(
            self.common.get_indexer(words).astype(np.uint16), words, indices
        )

    def decode(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Convert the output of ``encode`` back to word hashes."""
        words = self.common.to_numpy().take(codes, mode="clip")
        words.put(np.flatnonzero(codes == RARE_CODE), rare_hashes)
        return words

    def deal(
        self, hashes: np.ndarray, words: list[np.ndarray], *fields: np.ndarray
    ) -> dict:
        """Partition tokens by ``hashes`` into one block per non-empty bucket, preserving order within each block."""
        indices = np.arange(len(hashes) * len(words)).reshape(-1, len(words))
        return self.deal_encoded(
            hashes, *self.encode(np.column_stack(words).ravel(), indices), *fields
        )

    def deal_encoded(
        self,
        hashes: np.ndarray,
        codes: np.ndarray,
        rare_hashes: np.ndarray,
        *fields: np.ndarray,
    ) -> dict:
        """Partition already encoded words as ``deal`` does. ``codes`` has one row per token."""
        buckets = (hashes % self.buckets).astype(np.min_scalar_type(self.buckets))
        sizes = np.bincount(buckets)
        nonempty_buckets = np.flatnonzero(sizes)
        records = np.rec.fromarrays([*codes.T, *fields])
        rare_buckets = buckets[np.flatnonzero(codes == RARE_CODE) // codes.shape[1]]

        def split_by_bucket(
            values: np.ndarray, buckets: np.ndarray, sizes: np.ndarray
        ) -> pa.Array:
            return to_blocks(
                values.take(np.argsort(buckets, kind="stable")),
                np.append(0, sizes[nonempty_buckets].cumsum()),
            )

        rare_blocks = split_by_bucket(
            rare_hashes, rare_buckets, np.bincount(rare_buckets, minlength=len(sizes))
        )
        return {
            "bucket": nonempty_buckets,
            "block": split_by_bucket(records, buckets, sizes),
            "rare_words": rare_blocks,
        }

    def receive(
        self, blocks: pa.Table | pa.RecordBatch, width: int, *dtypes: np.dtype | str
    ) -> tuple:
        """Deserialize blocks into a list of ``width`` word hash arrays, followed by the field arrays."""
        codes, rare_hashes, *fields = unpack_encoded_blocks(blocks, width, *dtypes)
        return list(self.decode(codes, rare_hashes).T), *fields


def select_words(
    codes: np.ndarray, words: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the precomputed codes at ``indices`` and the rare words' hashes, as ``TokenLayout.encode`` does."""
    selected_codes = codes.take(indices)
    return selected_codes, words.take(
        indices.take(np.flatnonzero(selected_codes == RARE_CODE))
    )


def unpack_encoded_blocks(
    blocks: pa.Table | pa.RecordBatch, width: int, *dtypes: np.dtype | str
) -> tuple:
    """Deserialize blocks into ``width`` codes per token, the rare word hashes, and the field arrays."""
    records = from_blocks(
        blocks["block"],
        np.dtype([("", f"V{2 * width}"), *(("", dtype) for dtype in dtypes)]),
    )
    codes, *fields = (records[name].copy() for name in records.dtype.names)
    return (
        codes.view(np.uint16).reshape(-1, width),
        from_blocks(blocks["rare_words"], np.dtype("i8")),
        *fields,
    )


def extend_context_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one word, or 0 if there is no word. The empty context is also 0."""
    mixed = contexts.view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed ^= words.view(np.uint64)
    mixed *= words != 0
    return mixed.view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode low-cardinality values. By default pandas sizes its hash table as if all were distinct."""
    return pd.factorize(values, size_hint=len(values) // 4)


def tasks_for_tokens(spark: SparkSession, num_tokens: int) -> int:
    """Return the task count for a pass over ``num_tokens`` tokens, as a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(num_tokens / num_cores / _TOKENS_PER_TASK))


def map_rows(
    df: DataFrame, row_fn: Callable[..., dict], schema: str, *shared_args: object
) -> DataFrame:
    """Apply ``row_fn`` to each row as a dict. Like ``map_batches``, for rows large enough to process individually."""

    def process_batch(batch: pa.RecordBatch, *args: object) -> dict:
        return concat_results([row_fn(row, *args) for row in batch.to_pylist()])

    return map_batches(df, process_batch, schema, *shared_args)


def lookup_in_buckets(
    blocks: DataFrame,
    tables: DataFrame,
    num_tasks: int,
    load_fn: Callable,
    lookup_fn: Callable[..., tuple],
    output_fn: Callable[..., dict],
    schema: str,
    *shared_args: object,
) -> DataFrame:
    """Call ``lookup_fn(blocks, load_fn(table), *shared_args)`` with each bucket's ``table``, or None if it is missing.

    Blocks are streamed against the cached table one batch at a time, so hot keys do not increase memory use.
    Each batch's results are concatenated across buckets and converted to rows by ``output_fn(blocks, *arrays)``.
    """

    def process_batch(batch: pa.RecordBatch, table_cache: dict, *args: object) -> dict:
        buckets = batch["bucket"].to_numpy()
        slices = []
        results = []
        starts = run_starts(buckets)
        for start, end in zip(starts, np.append(starts[1:], len(batch))):
            bucket = buckets[start]
            table = batch["table"][start].as_py()
            if bucket not in table_cache:
                table_cache.clear()
                table_cache[bucket] = load_fn(table)
            slices.append(batch[start + (table is not None) : end])
            results.append(lookup_fn(slices[-1], table_cache[bucket], *args))
        return output_fn(
            pa.Table.from_batches(slices), *map(np.concatenate, zip(*results))
        )

    combined_df = blocks.unionByName(
        tables.select("bucket", "table"), allowMissingColumns=True
    )
    tables_first_df = combined_df.repartitionById(
        num_tasks, "bucket"
    ).sortWithinPartitions("bucket", F.isnull("table"))
    return map_batches(tables_first_df, process_batch, schema, {}, *shared_args)


def compress(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays with zstd after downcasting each to its narrowest type and splitting it into byte planes.

    64-bit hashes are not split, because they only compress when whole values repeat.
    """
    header, planes = [len(arrays)], []
    for values in arrays:
        width = (
            8
            if values.min(initial=0) < 0
            else np.min_scalar_type(values.max(initial=0)).itemsize
        )
        header += [len(values), width]
        data = values.astype(f"<u{width}").view(np.uint8)
        planes += [data] if width == 8 else list(data.reshape(-1, width).T)
    return np.array(header, "<i8").tobytes() + pa.compress(
        np.concatenate(planes), "zstd", asbytes=True
    )


def decompress(packed: bytes, widen: bool = True) -> list[np.ndarray]:
    """Restore the arrays from ``compress``, as int64 if ``widen`` is set and in their narrowest types otherwise."""
    header = np.frombuffer(packed, "<i8", 1 + 2 * int.from_bytes(packed[:8], "little"))
    widths = header[2::2]
    ends = np.cumsum(header[1::2] * header[2::2])
    data = np.frombuffer(
        pa.decompress(
            memoryview(packed)[header.nbytes :], ends[-1], "zstd", asbytes=True
        ),
        np.uint8,
    )
    arrays = map(_from_byte_planes, np.split(data, ends[:-1]), widths)
    return [
        values.astype(np.int64, copy=False) if widen else values for values in arrays
    ]


def to_blocks(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return strings_from_bytes(
        records.view(np.uint8, np.ndarray), offsets * records.itemsize
    ).cast(pa.binary())


def from_blocks(
    blocks: pa.Array | pa.ChunkedArray, record_dtype: np.dtype
) -> np.ndarray:
    if not len(blocks):
        return np.empty(0, record_dtype)
    return string_bytes(
        blocks.combine_chunks() if isinstance(blocks, pa.ChunkedArray) else blocks
    )[0].view(record_dtype)


def _from_byte_planes(data: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return data.copy().view("<i8")
    *lower_planes, highest_plane = data.reshape(width, -1)
    values = highest_plane.astype(f"u{width}")
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def concat_results(results: list[dict]) -> dict:
    if len(results) == 1:
        return results[0]
    batches = list(map(pa.record_batch, results))
    return {
        name: pa.concat_arrays([batch[name] for batch in batches])
        for name in results[0]
    }
