"""Shared test helpers for reading results, comparing tables and running reference SQL."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.schemas import INPUT_SCHEMAS
from shelfrank.sql import load_statement


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(
    folder: Path, name: str, records: list[tuple] | pa.Table, part: int = 0
) -> None:
    """Write one Parquet part file to an input table. Tuples must follow the schema's column order."""
    if not isinstance(records, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        records = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(records, folder / f"{name}.parquet" / f"part-{part:03d}.parquet")


def read_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB. Inputs are registered as Arrow because DuckDB relies on Parquet statistics, which omit NaN."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_SCHEMAS:
            if name in sql:
                connection.register(name, read_table(folder, name))
        return pa.table(connection.sql(sql))


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run a job's reference SQL to get its expected output."""
    return run_sql(folder, load_statement(name))


def read_reference_triples(folder: str) -> list[tuple]:
    return rows(
        run_reference_sql(folder, "rating_triples"), "num_id", "num_product", "rating"
    )


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def vectors_by_id(
    table: DataFrame | pa.Table, id_col: str = "id"
) -> dict[int, np.ndarray]:
    return {
        vector_id: np.array(features)
        for vector_id, features in rows(table, id_col, "features")
    }


def split_vectors_by_entity(table: DataFrame | pa.Table) -> tuple[dict, dict]:
    """Split a table into user vectors and product vectors by its ``entity`` column."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return tuple(
        vectors_by_id(table.filter(pc.field("entity") == entity))
        for entity in ("user", "product")
    )


def read_saved_vectors(folder: str) -> tuple[dict, dict]:
    return tuple(
        vectors_by_id(read_table(folder, name))
        for name in ("user_factors", "item_factors")
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"[{format_type(dtype.value_type)}]"
        return str(
            [(field.name, format_type(field.type)) for field in dtype]
            if pa.types.is_struct(dtype)
            else dtype
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(part) for part in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
