"""Shared test helpers for building tables and data directories and comparing against DuckDB."""

import math
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

from exolake import schemas
from exolake.sources.tables import INPUT_TABLES

INPUT_SCHEMAS = {name: table.schema for name, table in INPUT_TABLES.items()} | {
    "supplement_rows": schemas.SUPPLEMENT_ROWS,
    "type_cache": schemas.TYPE_CACHE,
    "stored_planets": schemas.PLANETS[:-1],
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing fields with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: str | StructType, *rows: tuple | Mapping
) -> DataFrame:
    """Create a small DataFrame from a schema and rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[tuple | Mapping] | pa.Table
) -> None:
    """Append one Parquet file to an input table in a data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(INPUT_SCHEMAS[table_name], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def create_data_dir(
    data_dir: Path, **tables: Iterable[tuple | Mapping] | pa.Table
) -> str:
    """Create a data directory with the given input tables; all other input tables are empty."""
    for name in INPUT_SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def approx_row(*values: object) -> tuple:
    """Build an expected row whose floats are compared with a relative tolerance of 1e-5."""
    return tuple(
        approx(value, rel=1e-5) if isinstance(value, float) else value
        for value in values
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def collect_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Run the query and return the input column names of each shuffle."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    plan_tree, _, details = stdout.getvalue().partition("== Initial Plan ==")
    exchange_inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput (.*)", details))
    exchange_ids = re.findall(r" Exchange \((\d+)\)", plan_tree)
    return [
        re.findall(r"([\w()]+)#\d+", exchange_inputs[node_id])
        for node_id in exchange_ids
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_table_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    tolerances = [
        {pa.float32(): 3e-7, pa.float64(): 1e-9}.get(dtype)
        for dtype in actual.schema.types
    ]
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        matches = map(_is_close, row, expected_row, tolerances)
        assert all(matches), f"{row} differs from {expected_row}"


def _normalize_types(data: DataFrame | pa.Table) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t for t in data.schema.types
    ]
    return data.cast(pa.schema(zip(data.column_names, dtypes, strict=True)))


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(value: object, expected: object, tolerance: float | None) -> bool:
    if tolerance is None or value is None or expected is None:
        return value == expected
    return math.isclose(value, expected, rel_tol=tolerance, abs_tol=1e-12)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
