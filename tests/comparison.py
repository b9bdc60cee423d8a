"""Validate a Spark result against its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    # Disable spilling so that a badly planned query fails instead of filling the disk.
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match, ignoring row order and floating-point error. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in sort_columns:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_match(
                    *pair
                ), f"{name}: {_get_row(actual, row_index)} != {_get_row(expected, row_index)}"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting the engine-specific time zone of timestamps."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _get_row(table: pa.Table, row_index: int) -> dict:
    return table.slice(row_index, 1).to_pylist()[0]


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
