"""Operators for filtering quotes and pairing each with its contract's previous quote."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chaindesk.functions.changes import PCT_COLUMNS, float_pct_change
from chaindesk.functions.clock import interval
from chaindesk.functions.columns import ColumnOrName, as_column
from chaindesk.functions.contracts import is_complete, lower_case_side
from chaindesk.operators.ordered import (
    HOME_SLICE,
    SLICE,
    OverlappingSlices,
    with_range_slice,
)
from chaindesk.operators.sizing import (
    transform_by_skew,
    repartition_by_row_count,
    get_shuffle_partitions,
)
from chaindesk.schemas import CHAIN_KEYS, CONTRACT_KEYS, QUOTE_ORDER
from chaindesk.settings import LOOKBACK
from chaindesk.sources.scratch import materialize
from chaindesk.sources.tables import Period

# Columns copied from the previous quote as ``prev_<name>``.
LAG_COLUMNS = (*QUOTE_ORDER, *PCT_COLUMNS)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep quotes or signals with a complete contract key and timestamp, and lowercase ``side``.

    The other quote operators expect their input to have been filtered by this function.
    """
    return df.filter(is_complete()).withColumn("side", lower_case_side())


def get_distinct_ticks(quotes: DataFrame) -> DataFrame:
    """Return the distinct quote timestamps of each chain."""
    return quotes.select(*CHAIN_KEYS, F.col("created_at").alias("tick_at")).distinct()


def get_latest_tick(quotes: DataFrame) -> DataFrame:
    """Return the latest quote timestamp of each chain as ``tick_at``."""
    return quotes.groupBy(*CHAIN_KEYS).agg(F.max("created_at").alias("tick_at"))


def filter_recent_quotes(
    quotes: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep quotes within the lookback of their chain's latest tick, which is added as ``tick_at``.

    The window is based on event time rather than wall-clock time, so an inactive chain retains its most recent quotes.
    """
    # Materialize the latest ticks so that Spark knows their size and can broadcast them if small enough.
    latest_ticks = materialize(get_latest_tick(quotes))
    if tick_range := Period.of(latest_ticks, "tick_at"):
        # This filter does not change the result, but unlike the join it is pushed down to the scan.
        quotes = quotes.filter(
            tick_range.widened(before=lookback).contains("created_at")
        )
    return quotes.join(latest_ticks, list(CHAIN_KEYS)).filter(
        F.col("tick_at") - F.col("created_at") <= interval(lookback)
    )


def get_latest_quotes(
    quotes: DataFrame,
    n: int = 2,
    group_keys: Sequence[str] = CONTRACT_KEYS,
    order: Sequence[str] = QUOTE_ORDER,
) -> DataFrame:
    """Return the latest ``n`` quotes per group. Spark applies the limit within each task before the shuffle."""
    latest_first = Window.partitionBy(*group_keys).orderBy(*map(F.desc, order))
    return (
        quotes.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") <= n)
        .drop("_age")
    )


def prune_quote_state(quotes: DataFrame, lookback: timedelta) -> DataFrame:
    """Keep only what later ticks need: each contract's last two quotes within the lookback of its chain's latest tick."""
    age = F.max("created_at").over(Window.partitionBy(*CHAIN_KEYS)) - F.col(
        "created_at"
    )
    return (
        get_latest_quotes(quotes)
        .withColumn("_age", age)
        .filter(F.col("_age") <= interval(lookback))
        .drop("_age")
    )


def get_tick_quotes(quotes: DataFrame, *measures: str) -> DataFrame:
    """Return one row per contract and ``tick_at``, resolving duplicates from repeated loads by highest ``quote_id``."""
    latest_values = (F.expr(f"max_by({name}, quote_id) AS {name}") for name in measures)
    return quotes.groupBy(*CONTRACT_KEYS, F.col("created_at").alias("tick_at")).agg(
        *latest_values
    )


def build_lag_columns(order: WindowSpec) -> dict[str, Column]:
    """Build the ``prev_*`` columns over a window that orders each contract's quotes."""
    return {f"prev_{name}": F.lag(name).over(order) for name in LAG_COLUMNS}


def nullify_stale_previous(
    quotes: DataFrame, as_of: ColumnOrName, lookback: timedelta
) -> DataFrame:
    """Set the ``prev_*`` columns to null where the previous quote is outside the lookback at ``as_of``."""
    in_lookback = as_column(as_of) - F.col("prev_created_at") <= interval(lookback)
    masked_cols = {
        f"prev_{name}": F.expr(f"if(_in_view, prev_{name}, NULL)")
        for name in LAG_COLUMNS
    }
    return (
        quotes.withColumn("_in_view", in_lookback)
        .withColumns(masked_cols)
        .drop("_in_view")
    )


def with_adjacent_quotes(quotes: DataFrame, overlap: OverlappingSlices) -> DataFrame:
    """Add ``prev_*`` values from the contract's previous quote, and its next quote's timestamp as ``replaced_at``.

    Adjacent quotes further away than the overlap may be missed.
    """
    skew_filter = overlap.outgrown_by(quotes, CONTRACT_KEYS, "created_at")
    sliced = transform_by_skew(
        quotes,
        skew_filter,
        lambda unskewed: overlap.cut(unskewed, "created_at"),
        _slice_by_rank,
    )
    window = Window.partitionBy(SLICE, *CONTRACT_KEYS).orderBy(*QUOTE_ORDER)
    adjacent_cols = {
        **build_lag_columns(window),
        "replaced_at": F.lead("created_at").over(window),
    }
    return (
        repartition_by_row_count(sliced, (SLICE, *CONTRACT_KEYS))
        .withColumns(adjacent_cols)
        .filter(HOME_SLICE)
        .drop(HOME_SLICE, SLICE)
    )


def _slice_by_rank(quotes: DataFrame) -> DataFrame:
    """Split quotes into equal-sized slices, padding each with its contracts' immediately preceding and following quotes."""
    sliced = with_range_slice(
        quotes, [*CONTRACT_KEYS, *QUOTE_ORDER], get_shuffle_partitions(quotes)
    )
    values = F.struct(*LAG_COLUMNS)
    slice_window = Window.partitionBy(*CONTRACT_KEYS).orderBy(SLICE)
    boundary_quotes = (
        sliced.groupBy(*CONTRACT_KEYS, SLICE)
        .agg(F.min(values).alias("opening"), F.max(values).alias("closing"))
        .withColumns(
            {
                "earlier": F.lag(SLICE).over(slice_window),
                "later": F.lead(SLICE).over(slice_window),
            }
        )
        .selectExpr(
            *CONTRACT_KEYS,
            f"stack(2, earlier, opening, later, closing) AS ({SLICE}, quote)",
        )
        .filter(F.isnotnull(SLICE))
        .selectExpr(*CONTRACT_KEYS, SLICE, "quote.*", f"false AS {HOME_SLICE}")
    )
    return sliced.withColumn(HOME_SLICE, F.lit(True)).unionByName(
        boundary_quotes, allowMissingColumns=True
    )


def with_previous(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Add ``prev_*`` values from the contract's previous quote, or nulls if there is none within the lookback."""
    paired = with_adjacent_quotes(quotes, OverlappingSlices(before=lookback)).drop(
        "replaced_at"
    )
    return nullify_stale_previous(paired, "created_at", lookback)


def filter_with_previous(
    quotes: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the rows of ``with_previous`` that have a previous quote within the lookback."""
    paired = with_adjacent_quotes(quotes, OverlappingSlices(before=lookback)).drop(
        "replaced_at"
    )
    return paired.filter(
        F.col("created_at") - F.col("prev_created_at") <= interval(lookback)
    )


def with_pct_changes(quotes: DataFrame) -> DataFrame:
    """Add the unrounded percent changes of price, open interest, volume and volatility from the ``prev_*`` values."""
    return quotes.withColumns(
        {name: float_pct_change(measure) for measure, name in PCT_COLUMNS.items()}
    )


def quote_changes(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return every quote with its ``prev_*`` values and the percent changes from them."""
    return with_pct_changes(with_previous(quotes, lookback))
