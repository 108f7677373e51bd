"""Order-independent result comparison. Floats must match to nine significant digits, all other values exactly."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chaindesk.plans.catalog import build_reference_sql
from chaindesk.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_reference_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns),
        _sorted_rows(expected, sort_columns),
        strict=False,
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{actual.num_rows} and {expected.num_rows} rows; {differences} in {actual_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table, order: list[str]) -> list[dict]:
    return table.sort_by([(name, "ascending") for name in order]).to_pylist()


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
