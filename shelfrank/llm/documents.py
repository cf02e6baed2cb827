"""Shared Spark utilities for corpus operators: document keys, Arrow batch processing and resource cleanup."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.session import apply_defaults, releasing_shuffles
from shelfrank.staging import new_scratch_path, staging_scope, write_parquet

# Documents are identified by id. The hash only disambiguates different texts that share an id.
KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash int"

# Keep batches small: a task's intermediate arrays are about 30 times the size of the input text.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_BLOCK_CELLS = 2**15

# The Bloom filter has up to 2**20 cells of 64 bits each.
_SIEVE_CELL_BITS = 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*_key(), sanitized_text())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(*_key(), F.struct("*").alias("row"))


def join_by_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on the document key, using null-safe equality for ids."""
    right = right.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    join_condition = F.col("doc_id").eqNullSafe(F.col("other_id")) & (
        F.col("text_hash") == F.col("other_hash")
    )
    return left.join(right, join_condition, how).drop("other_id", "other_hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches of ``keys`` and definite non-matches.

    Uses a fixed-size broadcast Bloom filter. Only possible matches then need an exact join, so most text is never
    shuffled. The false positive rate climbs beyond roughly ten million keys.
    """
    key_hash = F.xxhash64(*KEY)
    cell = F.shiftrightunsigned(key_hash, 64 - _SIEVE_CELL_BITS).alias("cell")
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(n)))
        for n in range(2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = F.broadcast(keys.groupBy(cell).agg(F.bit_or(mask).alias("bits")))
    joined = rows.select("*", cell).join(bloom_filter, "cell", "left")
    may_match = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(may_match).select(rows.columns), joined.where(
        ~may_match
    ).select(rows.columns)


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_keys``, preserving all columns."""
    candidates, unmatched = split_by_bloom_filter(
        select_keyed_rows(docs), excluded_keys
    )
    return unmatched.union(
        join_by_key(candidates, excluded_keys.select(KEY), "left_anti")
    ).select("row.*")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to restore duplicates that were collapsed by grouping on the key."""
    return rows.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def map_batches(
    rows: DataFrame, function: Callable[..., dict], columns: str, *shared: object
) -> DataFrame:
    """Map small Arrow batches with ``function(batch, *shared)``, which returns a dict of output columns.

    The shared values are broadcast, so callers must bound their size. Because Spark reuses Python workers, each
    task releases unused memory both when it starts and when it finishes.
    """
    spark = rows.sparkSession
    apply_defaults(spark, _SMALL_BATCH_SETTINGS)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(shared))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        shared_args = cloudpickle.loads(broadcast.value)
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pydict(
                function(batch, *shared_args), arrow_schema
            )
            pa.default_memory_pool().release_unused()
        del shared_args
        _release_unused_memory()

    return rows.mapInArrow(map_partition, schema)


def sum_batches(
    rows: DataFrame,
    function: Callable[..., Iterable],
    shape: tuple,
    *shared: object,
    precision: type = np.float32,
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``function(batch, *shared)`` returns or yields row by row.

    The input is coalesced to one task per core, because each task shuffles a full array regardless of its input
    size. Sums are accumulated in double precision, then shuffled and returned in the given ``precision``.
    """
    spark = rows.sparkSession
    apply_defaults(spark, _SMALL_BATCH_SETTINGS)
    broadcast = spark.sparkContext.broadcast(shared)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            for i, values in enumerate(function(batch, *broadcast.value)):
                total[i] += values
        for start in range(0, total.size, _BLOCK_CELLS):
            cells = total.ravel()[start : start + _BLOCK_CELLS]
            yield pa.record_batch(
                {"start": [start], "cells": [cells.astype(precision).tobytes()]}
            )

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        cells = sum(
            np.frombuffer(block.as_buffer(), precision).astype(float)
            for block in blocks["cells"]
        )
        return pa.table(
            {"start": blocks["start"][:1], "cells": [cells.astype(precision).tobytes()]}
        )

    schema = "start long, cells binary"
    sums = np.zeros(shape, precision)
    num_tasks = spark.sparkContext.defaultParallelism
    partial_sums = rows.coalesce(num_tasks).mapInArrow(sum_partition, schema)
    with releasing_shuffles(spark):
        for start, cells in (
            partial_sums.groupBy("start").applyInArrow(sum_blocks, schema).collect()
        ):
            sums.ravel()[start : start + _BLOCK_CELLS] = np.frombuffer(cells, precision)
    broadcast.destroy(blocking=True)
    return sums


def batch_key(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch[name] for name in KEY}


def most_frequent_condition(table: DataFrame, count: str, max_rows: int) -> Column:
    """Return a predicate on the ``count`` column that selects at most ``max_rows`` top rows for broadcasting."""
    log_bucket = F.floor(8 * F.log2(count))
    cumulative_rows = 0
    for bucket, size in sorted(
        table.groupBy(log_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += size
        if cumulative_rows > max_rows:
            return log_bucket > bucket
    return F.lit(True)


def bounded_sample(rows: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample at most ``size`` rows, selected and ordered by a hash of ``key_columns`` regardless of partitioning."""
    key_hash = F.xxhash64(*key_columns)
    fraction = 2 * size / max(rows.count(), 1)
    return (
        rows.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
    )


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Average each document's ``quality`` values into one ``label``, ignoring values other than 0 and 1."""
    return (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a document operator to materialize its result and clean up its intermediate staged data."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        spark = docs.sparkSession
        path = new_scratch_path(spark)
        with staging_scope(spark), releasing_shuffles(spark):
            result = operator(docs, *args, **kwargs)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(str(path))

    return wrapper


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and libc cache it separately, so their peaks would otherwise add up."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]
