"""Spark session setup, default configuration and parallelism helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Every job applies these when it opens its source, regardless of how it was launched.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot-key rows compress so well that a skewed partition becomes a straggler well below the default thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum number of rows that a single task should group in memory.
_TASK_ROWS = 1_000_000

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def start_session(job_name: str) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    spark = (
        SparkSession.builder.appName(f"shelfrank {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    apply_defaults(spark, {"spark.sql.session.timeZone": "UTC"})
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of a step's shuffle files as soon as its result is staged."""
    applied_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the task count for CPU-bound work, whose cost is not reflected in its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_partition_count(spark: SparkSession, rows: float) -> int:
    """Estimate the partitions needed to group ``rows`` rows. Spark uses shuffle bytes, which understate memory use."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _TASK_ROWS))


def run_in_parallel(
    spark: SparkSession, action: Callable, items: Iterable, threads: int
) -> list:
    """Run a Spark action for each item on a thread pool, in the caller's job group and staging scope."""
    pool = ThreadPoolExecutor(threads)
    try:
        # Wrap each call separately, because threads must not share one set of Spark local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
