"""File-backed tables with idempotent writes. Existing files are never overwritten or deleted.

Each table assumes a single writer at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from heapq import nlargest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import timestamp_ntz_sql, trade_date
from chaindesk.schemas import Schema, to_ddl
from chaindesk.sources.folders import Folder, unique_name
from chaindesk.sources.inputs import JSON_LINES_OPTIONS

_NULL_DATE_PARTITION = "trade_date=__HIVE_DEFAULT_PARTITION__"


class Period:
    """A set of inclusive time intervals, used to prune partitions and filter rows when reading a table."""

    # Above this many intervals, those separated by the smallest gaps are merged.
    MAX_STRETCHES = 32

    def __init__(self, *intervals: tuple[datetime, datetime]):
        starts, ends = (
            sorted(timestamps) for timestamps in zip(*intervals, strict=True)
        )
        gaps = [
            (end, start)
            for end, start in zip(ends, starts[1:], strict=False)
            if end < start
        ]
        largest_gaps = sorted(
            nlargest(self.MAX_STRETCHES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            starts[0],
            *(bound for gap in largest_gaps for bound in gap),
            ends[-1],
        ]
        self.start = bounds[0]
        self.end = bounds[-1]
        self.stretches = list(zip(bounds[::2], bounds[1::2], strict=True))

    @staticmethod
    def of(df: DataFrame, column: str) -> "Period | None":
        """Build a period from each date's min and max timestamp, or return ``None`` if there are no timestamps.

        Because intervals are per date, a row that is a week late adds a single instant rather than the whole week.
        """
        daily_bounds = (
            df.groupBy(trade_date(column)).agg(F.min(column), F.max(column)).collect()
        )
        intervals = [(start, end) for day, start, end in daily_bounds if day]
        return Period(*intervals) if intervals else None

    @staticmethod
    def covering(*periods: "Period | None") -> "Period | None":
        intervals = [
            interval for period in periods if period for interval in period.stretches
        ]
        return Period(*intervals) if intervals else None

    def to_end_of_day(self) -> "Period":
        return Period(
            *((start, datetime.combine(end, time.max)) for start, end in self.stretches)
        )

    def from_start_of_day(self) -> "Period":
        return Period(
            *((datetime.combine(start, time.min), end) for start, end in self.stretches)
        )

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> "Period":
        starts = (
            start - min(before, start - datetime.min) for start, _ in self.stretches
        )
        ends = (end + min(after, datetime.max - end) for _, end in self.stretches)
        return Period(*zip(starts, ends, strict=True))

    def contains(self, column: str) -> Column:
        predicates = (
            f"{column} >= {timestamp_ntz_sql(start)} AND {column} <= {timestamp_ntz_sql(end)}"
            for start, end in self.stretches
        )
        return F.expr(" OR ".join(predicates))

    def has_partition(self, name: str) -> bool:
        """Return whether a partition directory matches a date in this period or is the null-date partition."""
        day = name.removeprefix("trade_date=")
        return name == _NULL_DATE_PARTITION or any(
            str(start.date()) <= day <= str(end.date()) for start, end in self.stretches
        )


@dataclass(frozen=True)
class _Table:
    folder: Folder
    schema: Schema
    key: Sequence[str]
    dated_by: str | None = None
    split_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    file_format: str = "parquet"

    @property
    def _options(self) -> dict[str, str]:
        return JSON_LINES_OPTIONS if self.file_format == "json" else {}

    def _empty(self) -> DataFrame:
        columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.schema.items()
        )
        return self.folder.spark.sql(f"SELECT {columns} WHERE false")

    def _load(self, folder: Folder, period: Period | None) -> DataFrame:
        read_schema = (
            {**self.schema, "trade_date": "date"} if self.dated_by else self.schema
        )
        names = [name for name in folder.children() if not name.startswith(("_", "."))]
        # Pass only the period's partition paths; otherwise Spark lists every file in the table before pruning.
        paths = (
            [(folder / name).path for name in names if period.has_partition(name)]
            if period
            else [folder.path]
        )
        if not (names and paths):
            return self._empty()
        df = folder.spark.read.load(
            paths,
            self.file_format,
            to_ddl(read_schema),
            basePath=folder.path,
            **self._options,
        )
        return self._within(df, period).selectExpr(*self.schema)

    def _within(self, df: DataFrame, period: Period | None) -> DataFrame:
        """Filter to the given period, always keeping rows with a null timestamp."""
        return (
            df.filter(period.contains(self.dated_by) | F.isnull(self.dated_by))
            if period
            else df
        )

    def _append(
        self, df: DataFrame, folder: Folder, in_time_order: bool = False
    ) -> None:
        df = df.selectExpr(*self.schema)
        partition_cols = list(self.split_by)
        if self.dated_by:
            df = df.withColumn("trade_date", trade_date(self.dated_by))
            partition_cols.append("trade_date")
        if partition_cols and not in_time_order:
            # Rebalancing coalesces small date partitions into few files and splits skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sorted_by)
        writer = df.write.options(**self._options)
        writer.save(
            folder.path,
            self.file_format,
            mode="append",
            partitionBy=partition_cols or None,
        )


class AppendTable(_Table):
    """An append-only table, partitioned by the ``split_by`` columns and the date of the ``dated_by`` column."""

    def read(self, period: Period | None = None) -> DataFrame:
        return self._load(self.folder, period)

    def insert_new(
        self, df: DataFrame, period: Period | None = None, in_time_order: bool = False
    ) -> None:
        """Append rows whose key is not already in the table, so a retry adds only what an interrupted write missed.

        ``period`` limits the scan for existing keys and must cover the input timestamps. Set ``in_time_order`` if the
        rows are still in arrival order: each task then holds few dates, so the initial write can skip the shuffle.
        """
        if self.folder.exists():
            df = df.join(self._load(self.folder, period), list(self.key), "left_anti")
            in_time_order = False
        self._append(df, self.folder, in_time_order)


class KeyedTable(_Table):
    """A merge-on-read table that supports upserts and deletes by key.

    Each write creates a numbered revision in its own subdirectory, either a full snapshot or a change set. A revision
    is visible only once its commit marker exists, so an interrupted write leaves the previous revision readable.
    Streams pass their batch ID as the revision, so a retried batch reads the same state and skips a committed write.
    """

    MARKER = "_COMMITTED"
    MAX_CHANGE_SETS = 32

    def read(
        self, period: Period | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to revision ``before``."""
        revisions = self._since_last_full(before)
        if not revisions:
            return self._empty()
        full_snapshot, *change_sets = revisions
        base_df = self._load(full_snapshot, period)
        if not change_sets:
            return base_df
        reader = self.folder.spark.read.schema(
            to_ddl({**self.schema, "deleted": "boolean", "revision": "bigint"})
        )
        return self._apply(
            base_df, reader.parquet(*(folder.path for folder in change_sets)), period
        )

    def replace(self, df: DataFrame, revision: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        revision_id = self._claim(revision)
        if revision_id is not None:
            target = self._new_revision(revision_id, "full")
            self._append(df, target)
            target.touch(self.MARKER)

    def merge(
        self, df: DataFrame, deleted: Column | None = None, revision: int | None = None
    ) -> None:
        """Upsert rows by key, deleting the keys of rows where ``deleted`` is true."""
        revision_id = self._claim(revision)
        if revision_id is None:
            return
        deleted = F.lit(False) if deleted is None else deleted
        changes = df.select(
            *self.schema,
            deleted.alias("deleted"),
            F.lit(revision_id).cast("bigint").alias("revision"),
        )
        num_active_revisions = len(self._since_last_full())
        if num_active_revisions == 0:
            self.replace(changes.filter("NOT deleted"), revision_id)
        elif num_active_revisions > self.MAX_CHANGE_SETS:
            self.replace(self._apply(self.read(), changes), revision_id)
        else:
            target = self._new_revision(revision_id, "changes")
            changes.write.parquet(target.path)
            target.touch(self.MARKER)

    def _apply(
        self, base_df: DataFrame, changes: DataFrame, period: Period | None = None
    ) -> DataFrame:
        revision_window = Window.partitionBy(*self.key).orderBy(F.desc("revision"))
        upserts = changes.withColumn(
            "age", F.row_number().over(revision_window)
        ).filter("age = 1 AND NOT deleted")
        unchanged_df = base_df.join(changes, list(self.key), "left_anti")
        return (
            self._within(upserts, period)
            .selectExpr(*self.schema)
            .unionByName(unchanged_df)
        )

    def _committed(self) -> Iterator[tuple[int, str]]:
        """Yield committed revision IDs and directory names, newest first. Commit markers are checked lazily."""
        for name in sorted(self.folder.children(), reverse=True):
            if name[0].isdigit() and (self.folder / name / self.MARKER).exists():
                yield int(name.partition("-")[0]), name

    def _since_last_full(self, before: int | None = None) -> list[Folder]:
        revisions = []
        for revision_id, name in self._committed():
            if before is None or revision_id < before:
                revisions.insert(0, self.folder / name)
                if "-full-" in name:
                    break
        return revisions

    def _claim(self, revision: int | None) -> int | None:
        """Return the revision ID to write, or ``None`` if the requested revision or a later one is already committed."""
        next_revision = next(
            (revision_id + 1 for revision_id, _ in self._committed()), 0
        )
        if revision is None:
            return next_revision
        return revision if revision >= next_revision else None

    def _new_revision(self, revision_id: int, revision_type: str) -> Folder:
        return self.folder / unique_name(f"{revision_id:010d}-{revision_type}")
