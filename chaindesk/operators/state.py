"""Point-in-time chain state used by the strategies, and the support and resistance levels derived from it.

A *state* has one row per tick and contract: the contract's latest quote within the lookback, with ``prev_*`` values
from the previous quote if that is also within the lookback. Contracts missing from a snapshot are forward-filled.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chaindesk.functions.clock import MICROSECOND, SECOND, micros, period_index
from chaindesk.functions.contracts import is_call, is_put
from chaindesk.operators.ordered import HOME_SLICE, SLICE, OverlappingSlices
from chaindesk.operators.quotes import (
    nullify_stale_previous,
    get_latest_quotes,
    build_lag_columns,
    filter_recent_quotes,
)
from chaindesk.operators.sizing import (
    transform_by_skew,
    is_skewed,
    repartition_by_row_count,
)
from chaindesk.schemas import CHAIN_KEYS, CONTRACT_KEYS, QUOTE_ORDER, TICK_KEYS
from chaindesk.settings import LOOKBACK
from chaindesk.sources.scratch import materialize

TICK_NO = "_tick_no"
# Grouping a state by these columns is equivalent to grouping by chain and tick, and reuses its existing partitioning.
STATE_TICK_KEYS = (SLICE, *CHAIN_KEYS, TICK_NO)

# Slice counts to try for skewed groups. The first that removes the skew is used, falling back to the last.
_SLICES_PER_LIFETIME = (2, 20)

SeriesTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def forward_fill(
    df: DataFrame,
    group_keys: Sequence[str],
    series_keys: Sequence[str],
    order: Sequence[str],
    max_age: timedelta,
    series_transform: SeriesTransform = lambda df, _: df,
) -> DataFrame:
    """Forward-fill each series to every distinct timestamp (``tick_at``) in its group, for at most ``max_age``.

    Ticks are numbered within each time slice. Each row is then exploded from its own tick until it is superseded or
    expires, so the cost scales with the output size rather than ticks times rows. The first ``order`` column must be
    the timestamp. ``series_transform`` runs before the explode and can access each row's predecessor.
    """
    time_col = order[0]
    partition_keys = (SLICE, *group_keys)
    time_window = Window.partitionBy(*partition_keys).orderBy("_micros")
    fill_window = time_window.rangeBetween(
        Window.unboundedPreceding, max_age // MICROSECOND
    )
    series_window = Window.partitionBy(*partition_keys, *series_keys).orderBy(*order)
    fill_bounds = {
        "_last_in_reach": F.max(TICK_NO).over(fill_window),
        "_last_foreign": F.max(F.expr(f"if({HOME_SLICE}, 0, {TICK_NO})")).over(
            fill_window
        ),
    }
    numbered = (
        repartition_by_row_count(
            _slice_with_history(df, group_keys, series_keys, order, max_age),
            partition_keys,
        )
        .withColumn("_micros", micros(time_col))
        .withColumn(TICK_NO, F.dense_rank().over(time_window))
        .withColumns(fill_bounds)
        .withColumn("_replaced", F.lead(TICK_NO).over(series_window))
    )
    first_tick = f"greatest({TICK_NO}, _last_foreign + 1)"
    last_tick = "least(_last_in_reach, _replaced - 1)"
    return (
        series_transform(numbered, series_window)
        .filter(f"{first_tick} <= {last_tick}")
        .withColumn(TICK_NO, F.expr(f"explode(sequence({first_tick}, {last_tick}))"))
        .drop(HOME_SLICE, "_micros", "_replaced", *fill_bounds)
        .withColumn(
            "tick_at",
            F.max(time_col).over(Window.partitionBy(*partition_keys, TICK_NO)),
        )
    )


def _slice_with_history(
    df: DataFrame,
    group_keys: Sequence[str],
    series_keys: Sequence[str],
    order: Sequence[str],
    max_age: timedelta,
) -> DataFrame:
    """Split each group into time slices, including the earlier rows that may still be valid in each slice.

    Skewed groups use slices that are a fraction of ``max_age``. Only a series' last two rows matter at any tick, so
    these groups keep only the last two per series and timestamp, and each slice carries only two per series forward.
    """
    time_col = order[0]
    overlap = OverlappingSlices(before=max_age)

    def slice_skewed_groups(skewed: DataFrame) -> DataFrame:
        pruned = materialize(
            get_latest_quotes(skewed, 2, (*group_keys, *series_keys, time_col), order)
        )
        for num_slices in _SLICES_PER_LIFETIME:
            sliced = pruned.withColumn(
                SLICE,
                period_index(
                    time_col, max(1, math.ceil(max_age / num_slices / SECOND)) * SECOND
                ),
            )
            if not is_skewed(sliced, [*group_keys, SLICE]):
                break
        carryover = get_latest_quotes(
            sliced, 2, (*group_keys, *series_keys, SLICE), order
        ).withColumn(HOME_SLICE, F.lit(False))
        later_slices = F.expr(f"explode(sequence({SLICE} + 1, {SLICE} + {num_slices}))")
        return sliced.withColumn(HOME_SLICE, F.lit(True)).unionByName(
            carryover.withColumn(SLICE, later_slices)
        )

    return transform_by_skew(
        df,
        overlap.outgrown_by(df, group_keys, time_col),
        lambda unskewed: overlap.cut(unskewed, time_col),
        slice_skewed_groups,
    )


def get_quotes_as_of_ticks(
    quotes: DataFrame, lookback: timedelta, preprocess: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each contract's latest quote at every tick. ``preprocess`` gets each quote once, with its ``prev_*`` values."""

    def add_lags_and_preprocess(df: DataFrame, window: WindowSpec) -> DataFrame:
        return preprocess(df.withColumns(build_lag_columns(window)))

    return forward_fill(
        quotes,
        CHAIN_KEYS,
        ("strike", "side"),
        QUOTE_ORDER,
        lookback,
        add_lags_and_preprocess,
    )


def chain_state(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return the state of every chain at each of its ticks."""
    return nullify_stale_previous(
        get_quotes_as_of_ticks(quotes, lookback, lambda df: df), "tick_at", lookback
    )


def get_latest_state(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return the state of every chain at its latest tick. Each task shuffles at most two quotes per contract."""
    window = Window.partitionBy(*CONTRACT_KEYS).orderBy(*QUOTE_ORDER)
    return (
        get_latest_quotes(filter_recent_quotes(quotes, lookback))
        .withColumns(
            {
                **build_lag_columns(window),
                "_replaced_at": F.lead("created_at").over(window),
            }
        )
        .filter("_replaced_at IS NULL")
        .drop("_replaced_at")
    )


def support_resistance(state: DataFrame) -> DataFrame:
    """Return the put strike (support) and call strike (resistance) with the highest open interest per chain and tick."""
    level_aggs = _build_level_aggregates()
    # A tick's latest quote has the tick's timestamp. Using it lets Spark prune the window that computes ``tick_at``.
    tick_at = F.max("created_at").alias("tick_at")
    ticks = state.groupBy(*_get_tick_keys(state)).agg(
        tick_at, *(agg.alias(name) for name, agg in level_aggs.items())
    )
    level_cols = [
        column
        for name in level_aggs
        for column in (f"{name}.strike AS {name}", f"{name}.oi AS {name}_oi")
    ]
    return ticks.selectExpr(*TICK_KEYS, *level_cols)


def with_levels(state: DataFrame) -> DataFrame:
    """Add each tick's ``support`` and ``resistance`` to its state rows."""
    tick_window = Window.partitionBy(*_get_tick_keys(state))
    return state.withColumns(
        {
            name: agg.over(tick_window)["strike"]
            for name, agg in _build_level_aggregates().items()
        }
    )


def _build_level_aggregates() -> dict[str, Column]:
    """Build the level aggregates. Null open interest ranks last but still yields a level; ties go to the lowest strike."""
    sort_key = F.expr("struct(oi, -strike AS lowness, strike)")
    return {
        "support": F.max(F.when(is_put(), sort_key)),
        "resistance": F.max(F.when(is_call(), sort_key)),
    }


def _get_tick_keys(state: DataFrame) -> Sequence[str]:
    return STATE_TICK_KEYS if TICK_NO in state.columns else TICK_KEYS
