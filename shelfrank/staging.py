"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A staged DataFrame is computed once, has its lineage truncated and survives executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfrank.paths import ScratchPath, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"shelfrank-{uuid4().hex}"

_scope: ContextVar[ScratchPath | None] = ContextVar("staging_scope", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory, setting it if needed. Only local sessions default to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfrank-"))
    return SharedPath(spark, checkpoint_dir or sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession) -> ScratchPath:
    """Return a unique path in the checkpoint directory.

    Outside a ``staging_scope``, cleanup is left to that directory's retention policy.
    """
    return ScratchPath(
        _scope.get() or ensure_checkpoint_folder(spark) / _RUN_FOLDER, uuid4().hex
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread staged in the block. Write or collect results before exiting."""
    scope_dir = new_scratch_path(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def write_parquet(rows: DataFrame, path: ScratchPath, **options: str) -> None:
    """Write a new Parquet directory. The caller tracks completion, so no ``_SUCCESS`` marker is needed."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).parquet(str(path))


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory with the given Parquet options and read them back."""
    return RollingStage(rows.sparkSession).advance(rows, **options)


@contextmanager
def staged_briefly(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Stage ``rows`` and delete them on exit. Other data staged within the block is retained."""
    path = new_scratch_path(rows.sparkSession)
    try:
        write_parquet(rows, path, **options)
        yield rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    finally:
        path.remove()


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the named aggregate metrics in the same pass."""
    return RollingStage(rows.sparkSession).advance_measured(rows, **metrics)


class RollingStage:
    """A rolling checkpoint for iterative jobs. Staging a new iteration deletes the previous one's files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: ScratchPath | None = None

    def advance(self, rows: DataFrame, **options: str) -> DataFrame:
        path = new_scratch_path(self._spark)
        write_parquet(rows, path, **options)
        if self._current is not None:
            self._current.remove()
        self._current = path
        return self._spark.read.schema(rows.schema).parquet(str(path))

    def advance_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return self.advance(rows.observe(observation, *metric_cols)), observation.get
