"""Table abstractions over Spark data sources: file directories and database connectors."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.paths import SharedPath
from shelfrank.staging import stage

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
}

# Options that let each file format round-trip its data. Only CSV is lossy: it reads
# empty strings as null.
FILE_FORMATS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
}


class Table(ABC):
    """Base class for named tables. All tables are readable; other operations depend on the storage backend."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, applying its declared schema if it has one."""

    def read_parsed(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the table and apply ``parse``, which must preserve all rows and pass through unknown columns."""
        return parse(self.read())

    def exists(self) -> bool:
        return True

    def origin(self) -> str:
        """Return a version identifier that changes on a full overwrite, if the backend can detect one."""
        return ""

    def stored_schema(self) -> StructType | None:
        """Return the schema recorded by the storage backend, if any."""
        return None

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        raise ValueError(f"a {type(self).__name__} cannot be read as a stream")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return its new contents, read back from storage."""
        raise ValueError(f"a {type(self).__name__} cannot be written")


class DataFrameTable(Table):
    """A table backed by a caller-supplied DataFrame. Missing columns are read as null."""

    def __init__(self, rows: DataFrame, columns: str | None):
        self._rows = rows
        self._columns = columns

    def read(self) -> DataFrame:
        if self._columns is None:
            return self._rows
        return self._rows.to(StructType.fromDDL(self._columns))

    def stored_schema(self) -> StructType:
        return self._rows.schema


class ConnectorTable(Table):
    """A table accessed through a Spark format and options, such as a collection in a document database."""

    def __init__(
        self,
        spark: SparkSession,
        source_format: str,
        options: Mapping[str, str],
        columns: str | None,
    ):
        self.spark = spark
        self.format = source_format
        self.options = dict(options)
        self.columns = columns

    def read(self) -> DataFrame:
        return self._load(self.columns)

    def exists(self) -> bool:
        return not self.read().isEmpty()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the new rows before overwriting, because an overwrite deletes the existing data first."""
        return self._overwrite(stage(rows))

    def _overwrite(self, rows: DataFrame) -> DataFrame:
        rows.write.format(self.format).options(**self.options).mode("overwrite").save()
        return self._load(rows.schema)

    def _load(self, schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(format=self.format, schema=schema, **self.options)


class FileTable(ConnectorTable):
    """A table backed by a file or directory. Overwrites are idempotent, but not atomic for readers."""

    def __init__(
        self,
        path: SharedPath,
        file_format: str,
        columns: str | None,
        options: Mapping[str, str],
    ):
        options = {**FILE_FORMATS[file_format], **options, "path": str(path)}
        super().__init__(path.spark, file_format, options, columns)
        self.path = path

    def exists(self) -> bool:
        return self.path.exists()

    def origin(self) -> str:
        return f"{self.path}@{self.path.modified()}"

    def stored_schema(self) -> StructType | None:
        return self._load(None).schema if self.format == "parquet" else None

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        options = {
            **self.options,
            **get_file_stream_options(self.path, files_per_batch),
        }
        return self.spark.readStream.load(
            format=self.format, schema=self.columns, **options
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return self._overwrite(rows)
        table_dir = _uri_to_path(self.path.qualified())
        if any(
            _uri_to_path(file_uri).startswith(table_dir)
            for file_uri in rows.inputFiles()
        ):
            raise ValueError(
                f"cannot overwrite {self.path} with rows that are read from it"
            )
        return super().replace(rows)


def get_file_stream_options(
    path: SharedPath, files_per_batch: int | None
) -> dict[str, str]:
    """Build streaming file source options for a path. Spark accepts a single file only as a glob pattern."""
    parent, slash, name = str(path).rpartition("/")
    options = {"path": f"{parent}{slash}{{{name}}}" if path.is_file() else str(path)}
    return options | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )


def _uri_to_path(uri: str) -> str:
    parts = urlparse(uri)
    return f"{parts.netloc}{unquote(parts.path)}/"
