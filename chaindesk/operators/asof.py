"""As-of join: match each row to the nearest row in time from another table.

Both tables are unioned and sorted, and a running aggregate propagates the nearest row, which avoids a pairwise join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import interval, descending_time_key
from chaindesk.functions.columns import ColumnOrName, as_column, all_not_null
from chaindesk.operators.ordered import (
    HOME_SLICE,
    SLICE,
    OverlappingSlices,
    min_agg,
    running,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_at: ColumnOrName,
    right_at: str,
    *,
    into: str,
    within: timedelta | None = None,
    forward: bool = False,
    ties: Sequence[ColumnOrName] = (),
    known_at: Column | None = None,
    may_crowd: bool = True,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    The right row's non-key columns are returned in the struct ``into``, which is null if there is no match.

    Args:
        within: maximum time difference to the right row, inclusive. Unbounded by default.
        forward: match the earliest right row at or after the timestamp instead.
        ties: tie-breakers for right rows with equal timestamps. The row with the lowest values is selected.
        known_at: for backward joins, the time a right row becomes available, if later than its own timestamp.
        may_crowd: whether to sample the inputs for skewed slices, which evaluates the inputs one more time.
    """
    time_rank = F.col(right_at) if forward else descending_time_key(right_at)
    ranking = [
        as_column(value).alias(f"rank_{i}")
        for i, value in enumerate([time_rank, *ties])
    ]
    candidate = F.struct(
        *ranking,
        F.struct(*(name for name in right.columns if name not in keys)).alias("row"),
    )
    right_rows = right.filter(all_not_null(*keys, right_at)).select(
        *keys,
        (F.col(right_at) if known_at is None else known_at).alias("_at"),
        candidate.alias("_offer"),
    )
    left_rows = left.withColumn("_at", as_column(left_at))
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    match, ts = F.col("_best.row"), F.col("_at")
    overlap = (
        OverlappingSlices(after=within) if forward else OverlappingSlices(before=within)
    )

    def match_within_slices(condition: Column) -> DataFrame:
        left_sliced = left_rows.filter(condition).withColumn(
            SLICE, overlap.slice_of(ts)
        )
        sliced = left_sliced.unionByName(
            overlap.cut(right_rows.filter(condition), ts).drop(HOME_SLICE),
            allowMissingColumns=True,
        )
        slice_window = Window.partitionBy(SLICE, *keys).orderBy(
            ts.desc() if forward else ts
        )
        return sliced.withColumn("_best", F.min("_offer").over(slice_window)).drop(
            SLICE
        )

    def match_across_slices(df: DataFrame) -> DataFrame:
        # In either direction, right rows are scanned before left rows with the same timestamp.
        tagged = df.withColumn("_turn", F.isnull("_offer") != forward)
        return running(
            tagged,
            keys,
            ["_at", "_turn"],
            {"_best": min_agg("_offer")},
            backward=forward,
        ).drop("_turn")

    if within is None:
        matched = match_across_slices(combined)
    elif (
        not may_crowd or (is_skewed := overlap.outgrown_by(combined, keys, ts)) is None
    ):
        matched = match_within_slices(F.lit(True))
    else:
        matched = match_within_slices(~is_skewed).unionByName(
            match_across_slices(combined.filter(is_skewed))
        )

    in_range = (
        ts.isNotNull()
        if within is None
        else F.abs(match[right_at] - ts) <= interval(within)
    )
    return (
        matched.filter("_offer IS NULL")
        .withColumn(into, F.when(in_range, match))
        .selectExpr(*left.columns, into)
    )
