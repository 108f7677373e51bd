"""Builders for small input tables. All names, accounts and documents are synthetic test data."""

import json
import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.schemas import INPUT_SCHEMAS, Schema, to_ddl

MONDAY_MORNING = datetime(2025, 3, 3, 10)
EXPIRY = date(2025, 3, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return MONDAY_MORNING + timedelta(seconds=seconds)


def quote(seconds: float, last_price: object = 50, **overrides: object) -> dict:
    contract = {
        "underlying": "ABC",
        "expiry": EXPIRY,
        "strike": 4150,
        "side": "ce",
        "created_at": at(seconds),
    }
    measures = {
        "last_price": last_price,
        "oi": 1000,
        "volume": 1000,
        "iv": 10,
        "delta": "0.4",
        "spot": 4120,
    }
    return contract | measures | overrides


def signal(seconds: float, last_price: object = 50, **overrides: object) -> dict:
    signal_fields = {
        "signal_type": "BUY_CE",
        "score": 1,
        "strike_offset": 0,
        "emitted_at": at(seconds),
    }
    return quote(seconds, last_price) | signal_fields | overrides


def make_leg(last_price: object = 50, **overrides: object) -> dict:
    measures = {
        "implied_volatility": 10,
        "last_price": last_price,
        "oi": 1000,
        "volume": 1000,
    }
    return measures | {"greeks": {"delta": 0.4}} | overrides


def make_payload(strikes: dict, spot: object = 4120) -> str:
    return json.dumps(
        {"data": {"last_price": spot, "oc": strikes}, "status": "success"}
    )


def make_snapshot(seconds: float, payload: str | None, **overrides: object) -> dict:
    return {
        "underlying": "ABC",
        "expiry": EXPIRY,
        "fetched_at": at(seconds),
        "payload": payload,
    } | overrides


def make_fetch(seconds: float, payload: str | None, **overrides: object) -> dict:
    return (
        make_snapshot(
            seconds, payload, account_id=1, expiry_text=str(EXPIRY), http_status=200
        )
        | overrides
    )


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. A bigint first column defaults to the 1-based row number; other columns default to null."""
    first_column = next(iter(schema))
    rows = [
        {first_column: row_number} | row if schema[first_column] == "bigint" else row
        for row_number, row in enumerate(rows, 1)
    ]
    columns = {}
    for name, data_type in schema.items():
        values = [row.get(name) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, decimal_match.groups()))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def frame(spark: SparkSession, table: str | Schema, rows: Iterable[dict]) -> DataFrame:
    schema = INPUT_SCHEMAS[table] if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_quotes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return filter_complete_rows(frame(spark, "option_quotes", rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
