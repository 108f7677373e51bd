"""Backtests of each signal over the rest of its trading day.

Signals need a unique ``signal_id``, a contract, ``created_at`` and ``last_price``. Quotes must be complete.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import MICROSECOND, MINUTE, interval, trade_date
from chaindesk.functions.columns import all_positive
from chaindesk.functions.contracts import has_valid_bid_ask
from chaindesk.operators.asof import asof_join
from chaindesk.operators.ordered import max_agg, min_agg, running, total
from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.operators.sizing import transform_by_skew, detect_skewed_keys
from chaindesk.operators.touches import (
    PriceBounds,
    SearchTier,
    find_first_touches,
    join_forward_quotes,
    search_tiers,
)
from chaindesk.schemas import CONTRACT_KEYS, POINTS_TYPE, PRICE_TYPE, QUOTE_ORDER
from chaindesk.settings import Barriers
from chaindesk.sources.scratch import materialize

STOPLOSS = "STOPLOSS"
TARGET = "TARGET"
ACTIVE = "ACTIVE"


def filter_backtestable(signals: DataFrame) -> DataFrame:
    """Keep the signals that are complete and have an entry price."""
    return filter_complete_rows(signals).filter("last_price IS NOT NULL")


def entry_price(barriers: Barriers) -> Column:
    """Return the signal's price, rounded half away from zero to the preset's ``entry_scale``."""
    return F.round("last_price", barriers.entry_scale).cast(
        f"decimal(18,{max(2, min(barriers.entry_scale, 6))})"
    )


def barrier_status(price: Column, entry: Column, barriers: Barriers) -> Column:
    """Return STOPLOSS or TARGET if the price reaches that barrier, otherwise ACTIVE (including for null prices)."""
    hit_stop = price <= entry - barriers.stop
    hit_target = price >= entry + barriers.target
    return F.when(hit_stop, STOPLOSS).when(hit_target, TARGET).otherwise(ACTIVE)


def _corridor(entry: Column, barriers: Barriers) -> PriceBounds:
    return PriceBounds(entry - barriers.stop, entry + barriers.target)


def _outcome_columns(touch: Column, barriers: Barriers) -> list[Column]:
    entry = entry_price(barriers)
    return [
        entry.alias("entry"),
        F.when(
            touch.isNotNull(), barrier_status(touch["price"], entry, barriers)
        ).alias("result"),
        touch["quote_id"].alias("exit_quote_id"),
        touch["created_at"].alias("exit_at"),
        touch["price"].alias("exit_price"),
        (touch["price"] - entry).try_cast(POINTS_TYPE).alias("points"),
    ]


def label_signals(
    signals: DataFrame, quotes: DataFrame, barriers: Barriers = Barriers()
) -> DataFrame:
    """Add each signal's ``entry`` and its first exit: ``result``, the exit quote, and the P&L in ``points``.

    The exit columns are null if neither barrier is touched that day or the signal is incomplete.
    """
    bounds = {"touch": _corridor(entry_price(barriers), barriers)}
    entries = signals.withColumns(
        {"stored_side": F.col("side"), "side": F.lower("side")}
    )
    touched = find_first_touches(
        entries, quotes, bounds, F.col("created_at")
    ).withColumn("side", F.col("stored_side"))
    return touched.select(*signals.columns, *_outcome_columns(F.col("touch"), barriers))


def label_under_presets(
    signals: DataFrame,
    quotes: DataFrame,
    presets: Mapping[str, Barriers],
    tiers: Sequence[SearchTier] = (),
    stacked: bool = True,
) -> DataFrame:
    """Label complete signals as in ``label_signals`` for several presets at once: one row per signal and ``preset``.

    If ``stacked`` is false, return one row per signal, with an ``outcomes`` array in preset order.
    """
    presets_by_touch = {f"touch_{i}": item for i, item in enumerate(presets.items())}
    bounds = {
        touch: _corridor(entry_price(barriers), barriers)
        for touch, (_, barriers) in presets_by_touch.items()
    }
    outcomes = [
        F.struct(
            F.lit(preset).alias("preset"), *_outcome_columns(F.col(touch), barriers)
        )
        for touch, (preset, barriers) in presets_by_touch.items()
    ]
    touched = find_first_touches(
        signals, quotes, bounds, F.col("created_at"), tiers=tiers
    )
    outcome_array = F.array(*outcomes)
    return touched.select(
        *signals.columns,
        F.inline(outcome_array) if stacked else outcome_array.alias("outcomes"),
    )


def label_over_grid(
    signals: DataFrame, quotes: DataFrame, stops: Sequence[int], targets: Sequence[int]
) -> DataFrame:
    """Compute ``result`` and ``points`` of complete signals for every pair of ``stop_points`` and ``target_points``.

    Each distance is searched once, independently. A pair's exit is the earlier of its two touches.
    """
    entry = F.col("entry")
    bounds = {
        **{f"stop_{stop}": PriceBounds(floor=entry - stop) for stop in stops},
        **{
            f"target_{target}": PriceBounds(ceiling=entry + target)
            for target in targets
        },
    }
    entries = signals.withColumn("entry", entry_price(Barriers()))

    def build_stack_expr(kind: str, distances: Sequence[int]) -> str:
        touches = ", ".join(f"{distance}, {kind}_{distance}" for distance in distances)
        return f"stack({len(distances)}, {touches}) AS ({kind}_points, {kind}_touch)"

    return (
        find_first_touches(
            entries, quotes, bounds, F.col("created_at"), basis=["entry"]
        )
        .selectExpr("*", build_stack_expr("stop", stops))
        .selectExpr("*", build_stack_expr("target", targets))
        .withColumn("touch", F.least("stop_touch", "target_touch"))
        .selectExpr(
            *signals.columns,
            "stop_points",
            "target_points",
            f"CASE touch WHEN stop_touch THEN '{STOPLOSS}' WHEN target_touch THEN '{TARGET}' END AS result",
            f"try_cast(touch.price - entry AS {POINTS_TYPE}) AS points",
        )
    )


def backtest_paths(
    signals: DataFrame,
    quotes: DataFrame,
    presets: Mapping[str, Barriers],
    also: Sequence[str] = (),
) -> DataFrame:
    """Return every quote from a signal's entry to its first exit, with its status. Signals without an exit are omitted.

    ``also`` lists the quote columns to include besides id, time and price.

    A signal's paths all start at the same quote, so only the longest is joined and sorted. The others are its prefixes.
    """
    tiers = search_tiers(signals, quotes)
    preset_indices = range(len(presets))
    outcome_exprs = (
        f"outcomes[{i}].{field} AS {field}_{i}"
        for i in preset_indices
        for field in ("entry", "exit_at")
    )
    exits = (
        label_under_presets(signals, quotes, presets, tiers, stacked=False)
        .selectExpr(
            "signal_id", *CONTRACT_KEYS, "created_at AS entered_at", *outcome_exprs
        )
        .withColumn(
            "exit_at", F.array_max(F.array(*(f"exit_at_{i}" for i in preset_indices)))
        )
        .filter("exit_at IS NOT NULL")
    )
    statuses = [
        F.when(
            F.col("preset") == name,
            barrier_status(F.col("last_price"), F.col("entry"), barriers),
        )
        for name, barriers in presets.items()
    ]
    prices = quotes.select(
        *dict.fromkeys([*CONTRACT_KEYS, *QUOTE_ORDER, "last_price", *also])
    )
    # Null out a preset's entry price on quotes after that preset's exit.
    entries = {
        f"entry_{i}": F.expr(f"if(created_at <= exit_at_{i}, entry_{i}, NULL)")
        for i in preset_indices
    }
    paths = join_forward_quotes(
        exits, prices, "entered_at", "exit_at", tiers
    ).withColumns(entries)

    def rank_unskewed(df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy("signal_id").orderBy(
            *map(F.desc, QUOTE_ORDER)
        )
        running_window = recency_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                f"recency_{i}": F.count(f"entry_{i}").over(running_window)
                for i in preset_indices
            }
        )

    def rank_skewed(df: DataFrame) -> DataFrame:
        counts = {
            f"recency_{i}": total(F.isnotnull(f"entry_{i}").cast("int"))
            for i in preset_indices
        }
        return running(
            materialize(df), ["signal_id"], QUOTE_ORDER, counts, backward=True
        )

    # A path spans at most one contract-day, which a single task can sort unless that key is skewed.
    is_skewed = detect_skewed_keys(
        quotes, [*CONTRACT_KEYS, F.col("created_at").cast("date")]
    )
    preset_columns = [
        field
        for i, name in enumerate(presets)
        for field in (F.lit(name), f"entry_{i}", f"recency_{i}")
    ]
    output_columns = (
        "preset",
        "signal_id",
        "quote_id",
        "created_at",
        "last_price",
        "entry",
        "status",
        "recency",
        *also,
    )
    return (
        transform_by_skew(paths, is_skewed, rank_unskewed, rank_skewed)
        .select(
            "*",
            F.stack(F.lit(len(presets)), *preset_columns).alias(
                "preset", "entry", "recency"
            ),
        )
        .filter("entry IS NOT NULL")
        .withColumns(
            {"status": F.coalesce(*statuses), "recency": F.col("recency").cast("int")}
        )
        .select(*dict.fromkeys(output_columns))
    )


def signal_excursions(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the best, worst and closing price move after each signal that day, ignoring stops and targets.

    Each contract-day is scanned once, backward. A signal is scanned before quotes with the same timestamp, so its
    aggregates cover only strictly later quotes.
    """
    path = quotes.filter(all_positive("last_price")).selectExpr(
        *CONTRACT_KEYS, *QUOTE_ORDER, "last_price AS price", "false AS is_signal"
    )
    entries = signals.selectExpr(
        "signal_id", *CONTRACT_KEYS, "created_at", "last_price", "true AS is_signal"
    )
    combined = entries.unionByName(path, allowMissingColumns=True).withColumn(
        "trade_date", trade_date("created_at")
    )
    aggs = {
        "path_quotes": total(F.expr("int(NOT is_signal)")),
        "best": min_agg(
            F.expr("if(NOT is_signal, struct(-price AS shortfall, created_at), NULL)")
        ),
        "worst": min_agg(F.expr("if(NOT is_signal, struct(price, created_at), NULL)")),
        "closing": max_agg(
            F.expr("if(NOT is_signal, struct(created_at, quote_id, price), NULL)")
        ),
    }
    aggregated = running(
        combined,
        (*CONTRACT_KEYS, "trade_date"),
        ["created_at", "is_signal"],
        aggs,
        backward=True,
    )
    return aggregated.filter("is_signal").selectExpr(
        "signal_id",
        "path_quotes",
        f"try_cast(-best.shortfall - last_price AS {POINTS_TYPE}) AS best_points",
        "best.created_at AS best_at",
        f"try_cast(worst.price - last_price AS {POINTS_TYPE}) AS worst_points",
        "worst.created_at AS worst_at",
        f"try_cast(closing.price - last_price AS {POINTS_TYPE}) AS close_points",
    )


def signal_markouts(
    signals: DataFrame,
    quotes: DataFrame,
    horizons: Sequence[int] = (60, 300, 900),
    tolerance: timedelta = MINUTE,
) -> DataFrame:
    """Compute each signal's return at the first quote within ``tolerance`` after each horizon (in seconds)."""
    signal_horizons = signals.withColumn(
        "horizon_seconds", F.explode(F.lit(list(horizons)))
    )
    horizon = F.expr("created_at + horizon_seconds * INTERVAL 1 SECOND")
    marks = quotes.filter(all_positive("last_price")).select(
        *CONTRACT_KEYS, *QUOTE_ORDER, "last_price"
    )
    return _join_next_quote(
        signal_horizons, marks, horizon, tolerance, into="mark"
    ).selectExpr(
        "signal_id",
        "horizon_seconds",
        "mark.quote_id AS mark_quote_id",
        f"try_cast(mark.last_price - last_price AS {POINTS_TYPE}) AS points",
        "try_divide(100 * double(mark.last_price - last_price), double(last_price)) AS return_pct",
    )


def spread_adjusted_outcomes(
    signals: DataFrame,
    quotes: DataFrame,
    barriers: Barriers = Barriers(),
    tolerance: timedelta = MINUTE,
) -> DataFrame:
    """Backtest signals as market orders that buy at the next snapshot's ask and sell at the bid."""
    valid_quotes = quotes.filter(has_valid_bid_ask())
    epsilon = interval(MICROSECOND)
    ask_quotes = valid_quotes.select(*CONTRACT_KEYS, *QUOTE_ORDER, "top_ask_price")
    orders = signals.select("signal_id", *CONTRACT_KEYS, "created_at", "last_price")
    filled = _join_next_quote(
        orders,
        ask_quotes,
        F.col("created_at") + epsilon,
        tolerance - MICROSECOND,
        into="fill",
    )

    entry = F.col("fill.top_ask_price")
    touch = F.col("touch")
    bounds = {"touch": _corridor(entry, barriers)}
    closed = find_first_touches(
        filled,
        valid_quotes,
        bounds,
        F.col("fill.created_at") + epsilon,
        price="top_bid_price",
    )
    status = barrier_status(touch["price"], entry, barriers)
    return closed.select(
        "signal_id",
        F.col("fill.quote_id").alias("entry_quote_id"),
        entry.cast(PRICE_TYPE).alias("entry_price"),
        (entry - F.col("last_price")).try_cast(POINTS_TYPE).alias("entry_cost"),
        touch["quote_id"].alias("exit_quote_id"),
        F.when(entry.isNull(), "NO_ENTRY")
        .when(touch.isNull(), "OPEN")
        .otherwise(status)
        .alias("result"),
        (touch["price"] - entry).cast(POINTS_TYPE).alias("points"),
    )


def _join_next_quote(
    signals: DataFrame, quotes: DataFrame, start: Column, within: timedelta, into: str
) -> DataFrame:
    """Join each signal to its contract's first quote at or after ``start`` on the signal's trade date."""
    signals, quotes = (
        df.withColumn("trade_date", trade_date("created_at"))
        for df in (signals, quotes)
    )
    keys = (*CONTRACT_KEYS, "trade_date")
    return asof_join(
        signals,
        quotes,
        keys,
        start,
        "created_at",
        into=into,
        within=within,
        forward=True,
        ties=["quote_id"],
    )
