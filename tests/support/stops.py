"""Fault injection that simulates a job crashing just before it writes to a given table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from chaindesk.sources.decision_log import DecisionLog
from chaindesk.sources.tables import AppendTable, KeyedTable

_WRITE_METHODS = (
    (AppendTable, "insert_new"),
    (KeyedTable, "replace"),
    (KeyedTable, "merge"),
    (DecisionLog, "publish"),
)


class Stopped(Exception):
    pass


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    def wrap_write(write):
        def stop_or_write(table, *args, **kwargs):
            if table.folder.path.endswith(f"/{table_name}"):
                raise Stopped(table_name)
            return write(table, *args, **kwargs)

        return stop_or_write

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in _WRITE_METHODS:
            patch.setattr(cls, method_name, wrap_write(getattr(cls, method_name)))
        yield
