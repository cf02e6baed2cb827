"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each commit is written to its own directory and becomes visible only once its empty marker file exists. Readers
see the snapshot from either before or after the commit. Writes use optimistic concurrency: if two writers start
from the same version, the one that locks the next version number commits and the other fails.
"""

from __future__ import annotations

import time
from functools import partial, reduce
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.paths import ScratchPath, SharedPath
from shelfrank.sources.tables import FileTable, Table
from shelfrank.staging import write_parquet

# Commits are merged on read. The most recent ones are compacted once this many are active.
MAX_LIVE_CHANGES = 12

# Commit locks are held only briefly. A lock older than this is assumed to belong to a crashed writer.
CLAIM_TIMEOUT_SECONDS = 300

_COMPACTION_PREFIX = "fold_"
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


class _Commit(NamedTuple):
    """A commit covering versions ``first`` through ``number``. Externally delivered base files are version 0."""

    number: int
    first: int
    token: str
    label: str

    @property
    def name(self) -> str:
        return (
            f"{self.number:010d}-{self.first}-{self.token}-{self.label}".removesuffix(
                "-"
            )
        )

    @property
    def folded(self) -> range:
        """The versions compacted by this commit, or an empty range if it is not a compaction."""
        return (
            range(*map(int, self.label.split("_")[1:]))
            if self.label.startswith(_COMPACTION_PREFIX)
            else range(0)
        )

    @classmethod
    def parse(cls, name: str) -> _Commit:
        version, first, token, *label = name.split("-", 3)
        return cls(int(version), int(first), token, "".join(label))


class VersionedTable(Table):
    """A table of commits under ``path``, applied on top of the base files in ``path.parquet`` if present.

    A labelled commit is applied only once, which makes batch replays idempotent. Base files are never
    modified. A ``streamed`` table retains its commits after compaction, because a stream may have
    consumed only some of them.
    """

    def __init__(
        self,
        path: SharedPath,
        columns: str | None = None,
        key: list[str] | None = None,
        streamed: bool = False,
    ):
        self.path = path
        self.columns = columns
        self.key = key
        self.streamed = streamed
        self._delivered = FileTable(
            SharedPath(path.spark, f"{path}.parquet"), "parquet", columns, {}
        )
        self._markers = path / "_commits"
        self._written: dict[_Commit, list[ScratchPath]] = {}
        self._last_read: int | None = None

    def exists(self) -> bool:
        return self.was_written() or self._delivered.exists()

    def was_written(self) -> bool:
        return bool(self._commits())

    def stored_schema(self) -> StructType:
        active = _get_active_commits(self._commits())
        return (
            self._load(active[-1], None).schema
            if active
            else self._delivered.stored_schema()
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream base files as they arrive, plus the rows committed before the stream starts."""
        commits = _get_uncompacted_commits(self._commits())
        if not commits:
            return self._delivered.stream(files_per_batch)
        parent, _, name = str(self.path).rpartition("/")
        data_dirs = [f"{name}/{commit.name}" for commit in commits] + [
            f"{name}.parquet"
        ] * (commits[0].first > 0)
        pattern = SharedPath(self.path.spark, f"{parent}/{{{','.join(data_dirs)}}}")
        return FileTable(pattern, "parquet", self.columns, {}).stream(files_per_batch)

    def origin(self) -> str:
        overwrites = [
            commit
            for commit in self._commits()
            if not commit.first and not commit.folded
        ]
        return overwrites[-1].name if overwrites else self._delivered.origin()

    def read(self) -> DataFrame:
        active = _get_active_commits(self._commits())
        self._last_read = _get_latest_version(active)
        dfs = [self._load(commit, self.columns) for commit in active]
        if not active or (active[0].first > 0 and self._delivered.exists()):
            dfs.insert(0, self._delivered.read())
        return self._merge(dfs)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        return self._commit(rows, label, first=0)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows without rewriting existing data. Return the appended rows, read back from storage."""
        if self.key:
            raise ValueError(
                f"{self.path} has a key, so it takes upserts rather than appends"
            )
        self._fold_if_due()
        return self._commit(rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Replace all rows for each incoming key without rewriting others. Return the upserted rows from storage."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self._fold_if_due()
        return self._commit(rows, label)

    def superseded(self) -> list[str]:
        """List the markers and directories that new readers no longer need, for a retention policy to expire."""
        commits = self._commits()
        stale = sorted(set(commits) - set(_get_active_commits(commits)))
        return [
            str(parent / commit.name)
            for commit in stale
            for parent in (self._markers, self.path)
        ]

    def _commits(self) -> list[_Commit]:
        return [_Commit.parse(name) for name in self._markers.names()]

    def _load(self, commit: _Commit, schema: StructType | str | None) -> DataFrame:
        return self.path.spark.read.load(
            str(self.path / commit.name), "parquet", schema
        )

    def _merge(self, dfs: list[DataFrame]) -> DataFrame:
        """Take each key's rows from the last DataFrame containing it. The first and largest is only filtered."""
        base, *deltas = dfs
        if not self.key or not deltas:
            return reduce(_union, dfs)
        updates = reduce(
            _union,
            [delta.withColumn("_age", F.lit(-i)) for i, delta in enumerate(deltas)],
        )
        unchanged = base.join(updates.select(self.key), self.key, "left_anti")
        if len(deltas) > 1:
            recency_rank = F.rank().over(Window.partitionBy(self.key).orderBy("_age"))
            updates = updates.withColumn("_age", recency_rank).filter("_age = 1")
        return _union(updates.drop("_age"), unchanged)

    def _fold_if_due(self) -> None:
        """Compact recent commits once ``MAX_LIVE_CHANGES`` are active.

        To limit write amplification, an older commit is included only if it is no larger than the newer ones combined.
        """
        active = _get_active_commits(self._commits())
        if len(active) < MAX_LIVE_CHANGES:
            return
        sizes = [(self.path / commit.name).size() for commit in active]
        start = len(active) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged = self._merge([self._load(commit, None) for commit in active[start:]])
        self._commit(
            merged,
            f"{_COMPACTION_PREFIX}{active[start].number}_{_get_latest_version(active) + 1}",
            active[start].first,
        )

    def _commit(
        self, rows: DataFrame, label: str, first: int | None = None
    ) -> DataFrame:
        commits = self._commits()
        # The version these rows were derived from. Any later version indicates a concurrent write.
        read_version = (
            _get_latest_version(commits) if self._last_read is None else self._last_read
        )
        self._last_read = None
        for commit in commits:
            if label and commit.label == label:
                return self._load(commit, rows.schema)
        if first is not None and not (
            self.streamed and label.startswith(_COMPACTION_PREFIX)
        ):
            self._remove_own(set(commits) - set(_get_active_commits(commits)))
        version = read_version + 1
        commit = _Commit(
            version, version if first is None else first, uuid4().hex, label
        )
        data_dir = ScratchPath(self.path, commit.name)
        marker = ScratchPath(self._markers, commit.name)
        write_parquet(rows, data_dir)
        lock = self._claim(version)
        try:
            if lock is None or _get_latest_version(self._commits()) != read_version:
                data_dir.remove()
                raise RuntimeError(
                    f"another job changed {self.path} meanwhile; run this one again"
                )
            marker.mark()
        finally:
            if lock is not None:
                lock.remove()
        self._written[commit] = [marker, data_dir]
        return self._load(commit, rows.schema)

    def _claim(self, version: int) -> ScratchPath | None:
        """Acquire the commit lock for ``version``, or return None if another writer holds it."""
        for attempt in count():
            lock = ScratchPath(self.path / "_claims", f"{version}-{attempt}")
            if lock.claim():
                return lock
            if time.time() - (lock.modified() or time.time()) < CLAIM_TIMEOUT_SECONDS:
                return None

    def _remove_own(self, stale: set[_Commit]) -> None:
        """Delete this writer's stale commits so they do not accumulate. Readers get a one-version grace period."""
        for commit in stale & self._written.keys():
            for path in self._written.pop(commit):
                path.remove()


def _get_latest_version(commits: list[_Commit]) -> int:
    return commits[-1].number if commits else 0


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later commit."""
    active: list[_Commit] = []
    for commit in commits:
        active = [
            *(earlier for earlier in active if earlier.number < commit.first),
            commit,
        ]
    return active


def _get_uncompacted_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the active commits as originally written, using a compaction only if any of its inputs have expired."""
    versions = {commit.number for commit in commits}
    return _get_active_commits(
        [
            commit
            for commit in commits
            if not (commit.folded and versions.issuperset(commit.folded))
        ]
    )
