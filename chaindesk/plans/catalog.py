"""Discover jobs and their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

SUBJECTS = (
    "feed",
    "signals",
    "backtests",
    "market",
    "orders",
    "journal",
    "quality",
    "models",
    "streams",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = (import_module(f"{__package__}.{subject}.jobs") for subject in SUBJECTS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the job packages, keyed by file stem."""
    files = (
        file
        for subject in SUBJECTS
        for file in resources.files(f"{__package__}.{subject}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement for the named query, reading from views named after the input tables.

    A ``-- uses: a, b AS c`` directive includes the queries ``a`` and ``b`` as CTEs, with ``b`` aliased to ``c``.
    A CTE named after an input table shadows that table for the rest of the statement.
    """
    sql = sql_files()[name]
    dependencies = [
        entry.strip().split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{build_reference_sql(names[0])}\n)"
        for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
