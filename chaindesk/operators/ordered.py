"""Skew-resistant ordered computations that avoid sending all rows for a key to one task.

A plain ``Window.partitionBy(key)`` sorts a high-volume index or account on a single core. These operators split each
key's rows into slices, apply window functions per slice, and exchange little data between slices:

* bounded lookbacks and lookaheads replicate rows near a slice boundary into the adjacent slice;
* unbounded ones seed each slice with a one-row aggregate of all preceding slices.

Slices are fixed time buckets, which are free to compute. A slice that is still skewed, for example by many duplicates
with one timestamp, is split further by rank. Slice ids only order rows within a key and are not comparable across keys.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import (
    MICROSECOND,
    SECOND,
    micros,
    period_index,
    whole_seconds,
)
from chaindesk.functions.columns import ColumnOrName, as_column, null_as_false
from chaindesk.operators.sizing import (
    transform_by_skew,
    detect_skewed_keys,
    get_shuffle_partitions,
)
from chaindesk.sources.scratch import materialize

SLICE = "_slice"
HOME_SLICE = "_home"

SLICE_LENGTH = timedelta(minutes=15)
# Ratio of slice length to overlap. With a ratio of N, one row in N is shuffled twice.
LENGTH_PER_OVERLAP = 6


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be reapplied to merge its own partial results. Nulls are ignored."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: Column


def total(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
        as_column(value),
    )


def min_agg(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.min, F.least, as_column(value))


def max_agg(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.max, F.greatest, as_column(value))


def count_agg() -> MergeableAggregate:
    return total(F.lit(1))


def with_range_slice(
    rows: DataFrame, order: Sequence[str], count: int | None = None
) -> DataFrame:
    """Range-partition rows evenly by ``order``, regardless of value skew, and add the partition id as ``SLICE``.

    If ``count`` is omitted, Spark sizes the partitions by bytes. Range boundaries are sampled, so the result is
    materialized to ensure that retried tasks see the same slices.
    """
    range_cols = [*order, F.xxhash64(*rows.columns)]
    partitioned = (
        rows.repartitionByRange(count, *range_cols)
        if count
        else rows.repartitionByRange(*range_cols)
    )
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))


def with_time_slice(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``SLICE`` column that buckets each key's rows by time. The first ``order`` column must be a timestamp.

    Only rows in a key's skewed time buckets are split further by rank and materialized.
    """
    # Duplicates compress so well that sizing partitions by bytes would coalesce them again.
    num_partitions = get_shuffle_partitions(rows)
    time_slice = (
        F.coalesce(period_index(order[0], SLICE_LENGTH), F.lit(-1)) * num_partitions
    )
    return transform_by_skew(
        rows,
        detect_skewed_keys(rows, [*keys, time_slice]),
        lambda unskewed: unskewed.withColumn(SLICE, time_slice),
        lambda skewed: with_range_slice(
            skewed, [*keys, *order], num_partitions
        ).withColumn(SLICE, time_slice + F.col(SLICE)),
    )


def range_bucket(rows: DataFrame, column: str, count: int) -> Column:
    """Return the zero-based equal-width bucket index for an id or timestamp column. Nulls go in bucket 0."""
    value = (
        whole_seconds(column)
        if dict(rows.dtypes)[column] == "timestamp_ntz"
        else F.col(column)
    )
    min_value, max_value = (
        bound or 0 for bound in rows.agg(F.min(value), F.max(value)).first()
    )
    boundaries = (
        min_value + (max_value - min_value + 1) * bucket // count
        for bucket in range(1, count)
    )
    return sum(
        (null_as_false(value >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


@dataclass(frozen=True)
class OverlappingSlices:
    """Time slices extended by ``before`` at the start and ``after`` at the end."""

    before: timedelta = timedelta(0)
    after: timedelta = timedelta(0)

    @property
    def length(self) -> timedelta:
        return (
            max(1, math.ceil((self.before + self.after) / SECOND))
            * LENGTH_PER_OVERLAP
            * SECOND
        )

    def slice_of(self, at: ColumnOrName) -> Column:
        return period_index(at, self.length)

    def outgrown_by(
        self, rows: DataFrame, keys: Sequence[str], at: ColumnOrName
    ) -> Column | None:
        """Detect keys with a slice too large for one task. See ``detect_skewed_keys``."""
        return detect_skewed_keys(rows, keys, within=[self.slice_of(at)])

    def cut(self, rows: DataFrame, at: ColumnOrName) -> DataFrame:
        """Replicate each row into every ``SLICE`` that covers it. ``HOME_SLICE`` flags the copy in its own slice."""
        before, after, length = (
            math.ceil(span / SECOND) for span in (self.before, self.after, self.length)
        )
        slices_sql = f"explode(sequence((_second - {after}) div {length}, (_second + {before}) div {length})) AS {SLICE}"
        return (
            rows.withColumn("_second", whole_seconds(at))
            .selectExpr("*", slices_sql)
            .selectExpr(
                "* EXCEPT (_second)", f"{SLICE} = _second div {length} AS {HOME_SLICE}"
            )
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
    *,
    slices: ColumnOrName | None = None,
    backward: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates per key. Null keys form their own group, and nulls sort first in ``order``.

    The input is read twice: once to pre-aggregate each slice, and once for the rows themselves.

    Args:
        slices: a slice id that is non-decreasing in ``order``. If omitted, the first order column must be a timestamp.
        backward: accumulate from the last row to the first.
        exclusive: exclude the current row from its aggregates.
    """
    sliced = (
        with_time_slice(rows, keys, order)
        if slices is None
        else rows.withColumn(SLICE, as_column(slices))
    )
    sliced = sliced.withColumns(
        {HOME_SLICE: F.lit(True), **{name: agg.value for name, agg in folds.items()}}
    )
    direction = F.desc if backward else F.asc
    frame_start = Window.unboundedPreceding
    aggregates = {name: agg.aggregate(name) for name, agg in folds.items()}

    prior_slices_window = (
        Window.partitionBy(*keys).orderBy(direction(SLICE)).rowsBetween(frame_start, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, SLICE)
        .agg(
            F.lit(False).alias(HOME_SLICE),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .withColumns(
            {
                name: aggregate.over(prior_slices_window)
                for name, aggregate in aggregates.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(HOME_SLICE, *map(direction, order))
        .rowsBetween(frame_start, -int(exclusive))
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(HOME_SLICE)
        .selectExpr(*dict.fromkeys([*rows.columns, *folds]))
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    lookback: timedelta,
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add per-key aggregates over the trailing window from ``at - lookback`` to ``at``, inclusive.

    Spark recomputes a sliding frame for every row. To avoid that, time is split into blocks of length ``lookback``, so
    each window is a suffix of one block plus a prefix of the next. Both are expanding frames that take one pass each.
    """
    block_micros = lookback // MICROSECOND
    blocks = (
        rows.withColumns(
            {"_micros": micros(at), **{name: agg.value for name, agg in folds.items()}}
        )
        .selectExpr("*", f"explode(array(true, false)) AS {HOME_SLICE}")
        .selectExpr(
            "*",
            f"_micros div {block_micros} + int(NOT {HOME_SLICE}) AS {SLICE}",
            f"_micros % {block_micros} AS _phase",
        )
    )
    window = Window.partitionBy(SLICE, *keys)
    is_home_slice = F.col(HOME_SLICE)
    aggregates = {
        name: agg.combine(
            agg.aggregate(F.when(is_home_slice, F.col(name))).over(
                window.orderBy("_phase")
            ),
            agg.aggregate(F.when(~is_home_slice, F.col(name))).over(
                window.orderBy(F.desc("_phase"))
            ),
        )
        for name, agg in folds.items()
    }
    return (
        blocks.withColumns(aggregates)
        .filter(is_home_slice)
        .drop("_micros", "_phase", SLICE, HOME_SLICE)
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
    *,
    starts_with: str,
    ends_with: str | None = None,
) -> DataFrame:
    """Aggregate each maximal run of a key's consecutive rows into one row using ``folds`` (gaps and islands).

    A row continues a run if its ``starts_with`` equals the previous row's ``ends_with``. Using one column for both
    gives runs of equal values. The first order column must be a timestamp; ``times`` counts its distinct values per run.

    Runs are first collapsed within each slice. Only a slice's first and last runs can cross a slice boundary, so only
    those two are merged with the key's other slices.
    """
    time_col, slice_keys = order[0], (SLICE, *keys)
    boundary_exprs = (
        "min_by(_start, _place) AS _start",
        "max_by(_end, _place) AS _end",
    )
    folds = {**folds, "times": count_agg()}
    run_aggs = {
        **folds,
        "_place": min_agg(F.struct(*order)),
        "_last_at": max_agg(time_col),
    }

    def merge_adjacent_runs(
        partial_runs: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("_place")
        continues_run = F.col("_start") == F.lag("_end").over(window)
        if SLICE not in group_keys:
            continues_run &= F.col(SLICE) != F.lag(SLICE).over(window)
        is_duplicate_time = null_as_false(
            continues_run
            & (F.col("_place")[time_col] == F.lag("_last_at").over(window))
        )
        return (
            partial_runs.withColumns(
                {
                    "_opens": ~null_as_false(continues_run),
                    "times": F.col("times") - is_duplicate_time.cast("int"),
                }
            )
            .withColumn("_run", F.count_if("_opens").over(window))
            .groupBy(*group_keys, "_run")
            .agg(
                *map(F.expr, boundary_exprs),
                *(agg.aggregate(name).alias(name) for name, agg in run_aggs.items()),
            )
        )

    boundary_cols = {
        "_start": F.col(starts_with),
        "_end": F.col(ends_with or starts_with),
    }
    single_row_runs = with_time_slice(rows, keys, order).withColumns(
        {**boundary_cols, **{name: agg.value for name, agg in run_aggs.items()}}
    )
    is_interior_run = (F.col("_run") > 1) & (
        F.col("_run") < F.max("_run").over(Window.partitionBy(*slice_keys))
    )
    slice_runs = merge_adjacent_runs(single_row_runs, slice_keys).withColumn(
        "_inner_slice", F.when(is_interior_run, F.col(SLICE))
    )
    return merge_adjacent_runs(slice_runs, ("_inner_slice", *keys)).selectExpr(
        *keys, *folds
    )
