"""Recorded input tables, each stored as a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaindesk.schemas import INPUT_SCHEMAS, to_ddl
from chaindesk.sources.folders import Folder

# Without an explicit format, Spark's JSON writer truncates timestamps to milliseconds.
JSON_LINES_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


class SchemaMismatchError(ValueError):
    """Raised when an input table is missing a column or has a column of the wrong type."""


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table])).parquet(
        _get_table_path(data_dir, table)
    )


def list_available_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in ``data_dir``."""
    return [
        table
        for table in INPUT_SCHEMAS
        if Folder(spark, _get_table_path(data_dir, table)).exists()
    ]


def validate_input_schemas(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Validate the tables' Parquet footers against their declared schemas, reporting all mismatches in one error."""
    mismatches = []
    for table in tables:
        actual_types = dict(spark.read.parquet(_get_table_path(data_dir, table)).dtypes)
        mismatches += [
            f"{table}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in INPUT_SCHEMAS[table].items()
            if actual_types.get(name) != expected_type
        ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def read_fetches(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read polling workers' feed responses from JSON Lines or Parquet. Malformed lines fail instead of yielding nulls."""
    return spark.read.load(
        path,
        format=file_format,
        schema=to_ddl(INPUT_SCHEMAS["chain_fetches"]),
        **JSON_LINES_OPTIONS,
    )


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame in the JSON Lines format that polling workers produce."""
    df.write.options(**JSON_LINES_OPTIONS).json(path)


def _get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"
