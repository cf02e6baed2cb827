"""Readers for externally produced files: raw text exports and saved Spark ML models."""

from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.operators.model import FactorModel
from shelfrank.operators.numbering import number_chunks
from shelfrank.paths import SharedPath
from shelfrank.schemas import DICTIONARIES
from shelfrank.sources.tables import Table, get_file_stream_options

_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


class TextExport(Table):
    """JSON Lines or CSV files read as unparsed lines, numbered from 0 in file name order."""

    def __init__(self, path: SharedPath):
        self.path = path

    def read(self) -> DataFrame:
        return number_chunks(self._lines(), _FILE_SPLIT_COLUMNS, "line_id").select(
            "line_id", "raw_line"
        )

    def read_parsed(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Parse lines before numbering them, since numbering stages the rows and parsed data may be much smaller."""
        return number_chunks(parse(self._lines()), _FILE_SPLIT_COLUMNS, "line_id").drop(
            *_FILE_SPLIT_COLUMNS
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream raw lines. ``line_id`` is null, because line positions are only defined for a complete export."""
        lines = self.path.spark.readStream.load(
            format="text", **get_file_stream_options(self.path, files_per_batch)
        )
        return lines.select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.col("value").alias("raw_line"),
        )

    def _lines(self) -> DataFrame:
        return self.path.spark.read.text(str(self.path)).select(
            F.col("value").alias("raw_line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )


class DictionaryExport(TextExport):
    """CSV exports of the user and product id dictionaries. Each file's header identifies its entity."""

    def read(self) -> DataFrame:
        lines = number_chunks(self._lines(), _FILE_SPLIT_COLUMNS, "line_id")
        header_error = F.raise_error(
            F.concat(F.lit("no dictionary header in "), "file_path")
        )
        header_matches = [
            F.when(F.col("header") == f"{key},num", entity)
            for entity, (_, key) in DICTIONARIES.items()
        ]
        entities = (
            lines.filter(F.col("file_block_start") == 0)
            .groupBy("file_path")
            .agg(F.min_by("raw_line", "line_id").alias("header"))
            .select(
                "file_path", F.coalesce(*header_matches, header_error).alias("entity")
            )
        )
        return skew_join(lines, entities, "file_path").select(
            "line_id", "entity", "raw_line"
        )


class SparkMlModel(Table):
    """A directory written by ``ALSModel.save``, read as this library's model table."""

    def __init__(self, path: SharedPath):
        self.path = path

    def read(self) -> DataFrame:
        return FactorModel.from_spark_ml(ALSModel.load(str(self.path))).as_table()
