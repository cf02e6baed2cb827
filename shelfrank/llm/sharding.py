"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the number of shards, so no hash ring or lookup table is needed.
Growing from n to n+1 shards moves 1/(n+1) of the documents, all of them to the new shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import get_compute_parallelism

# Use several hash ranges per task so that hash partitioning balances the load.
_RANGES_PER_TASK = 8


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return a key's zero-based shard. Keys are hashed as strings regardless of type, and null is a valid key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(np.asarray(hashes).view(np.uint64), num_shards))

    return jump_hash_udf(_stable_hash(key))


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned keys to shards with vectorized jump consistent hashing."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        # The linear congruential generator from the published algorithm.
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        next_shards = (shard_ids[active] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_bounds = next_shards < num_shards
        active, keys = active[in_bounds], keys[in_bounds]
        shard_ids[active] = next_shards[in_bounds]
    return shard_ids


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Slots are ordered by id hash, which gives a deterministic pseudorandom order. Each shard is split into hash
    ranges that are numbered independently, so no task has to sort a whole shard. Null, long and duplicate texts
    do not affect placement. Rows with the same id, including null, get adjacent slots ordered by text.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input returns no rows.
    """
    shard = shard_of("doc_id", num_shards)
    id_hash = _stable_hash("doc_id")
    range_bits = max(
        1,
        math.ceil(
            math.log2(
                _RANGES_PER_TASK
                * get_compute_parallelism(docs.sparkSession)
                / num_shards
            )
        ),
    )
    sharded_df = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        F.shiftright(id_hash, 64 - range_bits).alias("stretch"),
        id_hash.alias("position"),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets_df = (
        sharded_df.groupBy("shard", "stretch")
        .count()
        .withColumn("first", running_total - F.col("count"))
    )
    slot_window = Window.partitionBy("shard", "stretch").orderBy(
        "position", "row.doc_id", "row.text"
    )
    slot = F.col("first") + F.row_number().over(slot_window) - 1
    return (
        sharded_df.join(offsets_df, ["shard", "stretch"])
        .withColumn("slot", slot)
        .select("row.*", "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write the output of ``assign_shards`` to a new path as Parquet partitioned by ``shard``, and read it back."""
    sharded_df = assign_shards(docs, num_shards)
    sharded_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _stable_hash(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
