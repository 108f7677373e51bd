"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def null_as_false(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if the predicate holds, else null. Unlike ``when``, this evaluates a costly value only once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true if all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def all_positive(*names: str) -> Column:
    """Return true if all named columns are greater than zero."""
    return F.expr(" AND ".join(f"{name} > 0" for name in names))


def http_ok(status: ColumnOrName = "http_status") -> Column:
    """Return true for a 2xx status, and false for any other status or null (no response)."""
    return null_as_false(as_column(status).between(200, 299))
