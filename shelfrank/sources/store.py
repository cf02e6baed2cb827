"""A store is a set of named tables at an address. Each job has a source and a target store, which may be the same.

=========================  ==========================================================================
``/shop``, ``s3a://b/x``   Parquet: upstream ``<name>.parquet`` plus atomic commits made by jobs
``json:/shop``             Plain directories ``<name>.json``; likewise ``csv:`` and ``parquet:``
``release:/shop``          The tables of the latest full refresh cycle
``mongodb://host/db``      Collections; a bare ``mongodb:`` takes the URI from the options or session
=========================  ==========================================================================

The address can be overridden per table. An override points to the table itself and defaults to plain
Parquet. It may also be ``versioned:/shop/model`` for a table written by jobs, ``text:/exports``
for raw lines, ``mllib:/model`` for a model saved by Spark ML, or a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.paths import SharedPath
from shelfrank.schemas import (
    TABLE_SCHEMAS,
    REQUIRED_FIELDS,
    STREAMED_TABLES,
    UPSERT_KEYS,
)
from shelfrank.session import DEFAULT_SETTINGS, apply_defaults
from shelfrank.sources.documents import DOCUMENT_ID_SCHEMA, COLLECTION_ID_ASSIGNERS
from shelfrank.sources.exports import DictionaryExport, SparkMlModel, TextExport
from shelfrank.sources.releases import Releases
from shelfrank.sources.tables import (
    FILE_FORMATS,
    ConnectorTable,
    FileTable,
    DataFrameTable,
    Table,
)
from shelfrank.sources.versioned import VersionedTable
from shelfrank.staging import new_scratch_path

_VERSIONED_FORMAT = "versioned"
_MONGODB_FORMAT = "mongodb"
_FORMAT_PREFIXES = (*FILE_FORMATS, _VERSIONED_FORMAT, "release", "text", "mllib")

# (stored type, declared type) pairs that Spark widens on read.
_WIDENING_CASTS = {
    ("int", "bigint"),
    ("float", "double"),
    ("int", "double"),
    ("array<int>", "array<bigint>"),
}


class Store:
    """Resolves tables by name. ``options`` are passed through to file formats and connectors."""

    def __init__(
        self,
        spark: SparkSession,
        address: str | PathLike | None = None,
        tables: Mapping[str, str | DataFrame] | None = None,
        options: Mapping[str, str] | None = None,
        default_format: str = _VERSIONED_FORMAT,
    ):
        self.spark = spark
        self._address = address
        self._tables = dict(tables or {})
        self._options = dict(options or {})
        self._format, self._location = (
            _parse_address(str(address), default_format) if address else (None, None)
        )
        self.is_release = self._format == "release"
        if self.is_release:
            self._format = _VERSIONED_FORMAT
            self._location = str(Releases(SharedPath(spark, self._location)).current())

    def with_default_format(self, default_format: str) -> Store:
        """Return a copy of this store that uses ``default_format`` if its address has no format prefix."""
        return Store(
            self.spark, self._address, self._tables, self._options, default_format
        )

    @property
    def folder(self) -> SharedPath:
        """The store's root directory, for jobs that checkpoint their progress alongside their tables."""
        if self._format != _VERSIONED_FORMAT:
            raise ValueError(
                "this job needs a folder without a format prefix as its target"
            )
        return SharedPath(self.spark, self._location)

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        if (
            name in COLLECTION_ID_ASSIGNERS
            and isinstance(table, ConnectorTable)
            and table.format in ("json", _MONGODB_FORMAT)
        ):
            return COLLECTION_ID_ASSIGNERS[name](
                self.table(name, DOCUMENT_ID_SCHEMA).read()
            )
        return table.read()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows written to a table by upstream systems or by jobs."""
        return self.table(name).stream(files_per_batch)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its contents as read back from storage."""
        return self.table(name).replace(df)

    def has(self, name: str) -> bool:
        return (name in self._tables or self._format is not None) and self.table(
            name
        ).exists()

    def table(self, name: str, extra_columns: str | None = None) -> Table:
        schema = TABLE_SCHEMAS.get(name)
        if extra_columns:
            schema = f"{schema}, {extra_columns}"
        override = self._tables.get(name)
        if isinstance(override, DataFrame):
            return DataFrameTable(override, schema)
        if override is not None:
            return self._open(
                name, *_parse_address(override, "parquet"), schema, self._options
            )
        if self._format is None:
            raise ValueError(f"no address was given for table {name}")
        if self._format == _MONGODB_FORMAT:
            return self._open(
                name,
                _MONGODB_FORMAT,
                self._location,
                schema,
                {**self._options, "collection": name},
            )
        suffix = "" if self._format == _VERSIONED_FORMAT else f".{self._format}"
        return self._open(
            name,
            self._format,
            f"{self._location}/{name}{suffix}",
            schema,
            self._options,
        )

    def versioned(self, name: str, extra_columns: str | None = None) -> VersionedTable:
        """Return a versioned table to merge into. Overwriting in place would lose data if the job were interrupted."""
        table = self.table(name, extra_columns)
        if not isinstance(table, VersionedTable):
            raise ValueError(
                f"merging into {name} needs a folder without a format prefix as its target"
            )
        return table

    def check(self, *names: str) -> None:
        """Validate tables, raising a single error that lists every missing table, missing column and type mismatch.

        Schemaless sources are validated by scanning their rows for the required fields.
        """
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise ValueError("unusable input: " + "; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if not self.has(name):
            return [f"{name} is missing"]
        stored_schema = self.table(name).stored_schema()
        if stored_schema is None:
            fields = REQUIRED_FIELDS.get(name, ())
            row_count, *non_null_counts = (
                self.table(name).read().agg(F.count("*"), *map(F.count, fields)).first()
            )
            return [
                f"{name}.{field} is in none of {row_count} rows"
                for field, n in zip(fields, non_null_counts)
                if row_count and not n
            ]
        actual_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(TABLE_SCHEMAS[name])
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
            and (actual_types.get(column), expected) not in _WIDENING_CASTS
        ]

    def _open(
        self,
        name: str,
        table_format: str,
        location: str,
        schema: str | None,
        options: dict,
    ) -> Table:
        if table_format == _MONGODB_FORMAT:
            uri_options = {"connection.uri": location} if location else {}
            return ConnectorTable(
                self.spark, _MONGODB_FORMAT, options | uri_options, schema
            )
        path = SharedPath(self.spark, location)
        if table_format == _VERSIONED_FORMAT:
            stored_name = str(path).rpartition("/")[2]
            return VersionedTable(
                path,
                schema,
                UPSERT_KEYS.get(stored_name),
                stored_name in STREAMED_TABLES,
            )
        if table_format == "release":
            return VersionedTable(Releases(path).current() / name, schema)
        if table_format == "text":
            return DictionaryExport(path) if name == "id_lines" else TextExport(path)
        if table_format == "mllib":
            return SparkMlModel(path)
        return FileTable(path, table_format, schema, options)


StoreAddress = str | PathLike | Store


def open_source(spark: SparkSession, source: StoreAddress) -> Store:
    apply_defaults(spark, DEFAULT_SETTINGS)
    return source if isinstance(source, Store) else Store(spark, source)


def open_target(
    spark: SparkSession,
    target: StoreAddress | None,
    default_format: str = _VERSIONED_FORMAT,
) -> Store:
    """Open the store that a job writes to. Without a target, the job does a dry run in a new scratch directory."""
    return open_source(
        spark, target or str(new_scratch_path(spark))
    ).with_default_format(default_format)


def _parse_address(address: str, default_format: str) -> tuple[str, str]:
    prefix, colon, rest = address.partition(":")
    if colon and prefix in (_MONGODB_FORMAT, f"{_MONGODB_FORMAT}+srv"):
        return _MONGODB_FORMAT, address if rest else ""
    return (
        (prefix, rest)
        if colon and prefix in _FORMAT_PREFIXES
        else (default_format, address)
    )
