"""Paths on any file system Spark is configured for: HDFS, an object store or a local disk."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, as Spark reports it for input files."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        fs, path = self._resolve()
        statuses = fs.globStatus(path)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def claim(self) -> bool:
        """Atomically create an empty file if it does not exist. Only the caller that creates it gets True."""
        fs, path = self._resolve()
        fs.mkdirs(path.getParent())
        if fs.getUri().getScheme() == "file":
            # Hadoop's local file system uses a non-atomic check-then-create.
            return fs.pathToFile(path).createNewFile()
        try:
            fs.create(path, False).close()
        except Py4JJavaError:
            if fs.exists(path):
                return False
            raise
        return True

    def mark(self) -> None:
        """Create an empty marker file. It cannot be partially written, so it reliably signals completion."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def _resolve(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ScratchPath(SharedPath):
    """A temporary path with a unique name chosen by this run. Only scratch paths can be deleted."""

    def __init__(self, parent: SharedPath, unique_name: str):
        super().__init__(parent.spark, f"{parent}/{unique_name}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
