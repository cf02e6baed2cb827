"""Assign consecutive row numbers without moving a whole table or a skewed group into one partition."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfrank.operators.ranking import Order
from shelfrank.staging import stage


def number_rows(df: DataFrame, order_by: Order, name: str, start: int = 0) -> DataFrame:
    """Number the rows from ``start`` in the given order."""
    return number_chunks(
        _range_partition_and_sort(df, order_by), ["_range"], name, start
    ).drop("_range")


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Number each group's rows from 1. Keys must not be null. Large groups are sorted across multiple partitions.

    Rows are numbered within their sorted partition, with no further shuffle. Only a partition's first group can
    continue from an earlier partition, so at most one offset per partition is broadcast.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    schema = StructType([*sorted_df.schema, StructField(name, LongType())])
    numbered_df = stage(
        sorted_df.mapInArrow(partial(_number_runs, keys=list(keys), name=name), schema)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = numbered_df.groupBy(*keys, "_range").agg(F.count("*").alias("_shift"))
    offsets_df = counts.withColumn(
        "_shift", F.sum("_shift").over(preceding_window)
    ).dropna(subset="_shift")
    joined_df = numbered_df.join(F.broadcast(offsets_df), [*keys, "_range"], "left")
    return joined_df.withColumn(
        name, F.col(name) + F.coalesce("_shift", F.lit(0))
    ).drop("_range", "_shift")


def number_chunks(
    df: DataFrame, chunk_cols: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Number rows consecutively in chunk order. Each chunk must be read in order by a single task.

    Rows are staged with their position in the partition, so a task retry cannot renumber them. Only one
    count per chunk is collected to the driver.
    """
    staged_df = stage(df.withColumn(name, F.monotonically_increasing_id()))
    chunk_stats = (
        staged_df.groupBy(*chunk_cols)
        .agg(F.count("*").alias("rows"), F.max(name).alias("last"))
        .toArrow()
    )
    chunk_stats = chunk_stats.sort_by([(column, "ascending") for column in chunk_cols])
    offsets = pc.subtract(
        pc.cumulative_sum(chunk_stats["rows"], start=-1), chunk_stats["last"]
    )
    offsets_df = df.sparkSession.createDataFrame(
        chunk_stats.select(chunk_cols).append_column("_shift", offsets)
    )
    return (
        staged_df.join(offsets_df, list(chunk_cols))
        .withColumn(name, F.col(name) + F.col("_shift") + start)
        .drop("_shift")
    )


def _number_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str], name: str
) -> Iterator[pa.RecordBatch]:
    """Number each run of equal keys from 1, continuing across the batches of a partition."""
    last_key, last_number = None, 0
    for batch in filter(len, batches):
        key_batch, indices = batch.select(keys), np.arange(len(batch))
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(column[1:], column[:-1]))
                for column in key_batch.columns
            ],
            axis=0,
        )
        first_run_start = (
            -last_number if last_number and key_batch[:1].equals(last_key) else 0
        )
        numbers = (
            indices
            + 1
            - np.maximum.accumulate(
                np.where(np.append(False, key_changed), indices, first_run_start)
            )
        )
        last_key = key_batch[-1:]
        last_number = numbers[-1]
        yield batch.append_column(name, pa.array(numbers))


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())
