"""Momentum and breakout signal generation, at the latest tick or replayed over the full history.

A replay returns the same signals as running a strategy after every tick, without looping over ticks.
``quote_id`` may be of any orderable type, including the struct that identifies a leg of a document.
"""

from collections.abc import Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions import rules
from chaindesk.functions.changes import PCT_COLUMNS, pct_change
from chaindesk.functions.clock import MICROSECOND, interval
from chaindesk.functions.contracts import strike_offset
from chaindesk.operators.asof import asof_join
from chaindesk.operators.ordered import OverlappingSlices
from chaindesk.operators.quotes import (
    LAG_COLUMNS,
    get_distinct_ticks,
    with_adjacent_quotes,
)
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.operators.state import (
    get_quotes_as_of_ticks,
    get_latest_state,
    with_levels,
)
from chaindesk.schemas import (
    CHAIN_KEYS,
    CONTRACT_KEYS,
    LIVE_QUOTES_SCHEMA,
    REPLAYED_SIGNALS_SCHEMA,
    SIGNAL_MEASURES,
    STRIKE_TYPE,
    TICK_KEYS,
)
from chaindesk.settings import Breakout, Momentum, Strategy
from chaindesk.sources.scratch import materialize

# A call and a put conflict when they share a strike and quote time.
CONFLICT_KEYS = (*CHAIN_KEYS, "strike", "created_at")

_ID_BUCKETS = 256


def momentum_signals(
    quotes: DataFrame,
    existing: DataFrame | None = None,
    strategy: Momentum = Momentum(),
) -> DataFrame:
    """Return momentum signals at each chain's latest tick, excluding quotes with a signal in ``existing``."""
    qualifying = get_latest_state(quotes, strategy.lookback).filter(
        rules.momentum_entry(strategy)
    )
    resolve_conflicts = (
        drop_conflicts if strategy.on_conflict == "drop" else strongest_side
    )
    selected = resolve_conflicts(exclude_signalled(qualifying, existing))
    return to_signals(selected.withColumnRenamed("tick_at", "emitted_at"), strategy)


def breakout_signals(
    quotes: DataFrame,
    existing: DataFrame | None = None,
    strategy: Breakout = Breakout(),
) -> DataFrame:
    """Return breakout signals at each chain's latest tick. Quotes signalled in ``existing`` still affect the levels."""
    qualifying = with_levels(get_latest_state(quotes, strategy.lookback)).filter(
        rules.breakout_entry(strategy)
    )
    return to_signals(
        exclude_signalled(qualifying, existing).withColumnRenamed(
            "tick_at", "emitted_at"
        ),
        strategy,
    )


def replay_signals(
    quotes: DataFrame,
    strategy: Strategy = Momentum(),
    after: DataFrame | None = None,
    only_at: DataFrame | None = None,
) -> DataFrame:
    """Return every signal the strategy would have emitted, with its first eligible tick as ``emitted_at``.

    Args:
        after: a ``tick_at`` watermark for some chains. Only later ticks emit; quotes up to it serve as history.
        only_at: the ticks (chain keys and ``tick_at``) at which the strategy runs. Defaults to all ticks.
    """
    if isinstance(strategy, Breakout):
        return to_signals(
            _compute_breakout_emissions(quotes, strategy, after, only_at), strategy
        )
    return to_signals(
        _filter_new_emissions(
            compute_momentum_emissions(quotes, [strategy], only_at), after
        ),
        strategy,
        "contested",
    )


def _filter_new_emissions(
    emissions: DataFrame, watermarks: DataFrame | None
) -> DataFrame:
    if watermarks is None:
        return emissions
    joined = emissions.join(prepare_for_skew_join(watermarks), list(CHAIN_KEYS), "left")
    return joined.filter("tick_at IS NULL OR emitted_at > tick_at").drop("tick_at")


def exclude_signalled(candidates: DataFrame, signals: DataFrame | None) -> DataFrame:
    """Drop candidates whose quote already has a signal, so that rerunning a strategy is idempotent."""
    return (
        candidates
        if signals is None
        else candidates.join(signals.select("quote_id"), "quote_id", "left_anti")
    )


def drop_conflicts(candidates: DataFrame) -> DataFrame:
    """Drop the call and the put of a strike if both are candidates with the same quote time."""
    side_count = F.count("*").over(Window.partitionBy(*CONFLICT_KEYS))
    return (
        candidates.withColumn("_sides", side_count).filter("_sides = 1").drop("_sides")
    )


def strongest_side(candidates: DataFrame) -> DataFrame:
    """Keep the higher-scoring side when a call and a put share a strike and quote time."""
    return (
        candidates.withColumn("_rank", _strength_rank(CONFLICT_KEYS))
        .filter("_rank = 1")
        .drop("_rank")
    )


def _strength_rank(partition_keys: Sequence[str]) -> Column:
    """Rank by descending momentum score, with nulls last and ties broken in favour of the call."""
    return F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(
            rules.momentum_score().desc_nulls_last(), "side"
        )
    )


def compute_momentum_emissions(
    quotes: DataFrame, variants: Sequence[Momentum], only_at: DataFrame | None = None
) -> DataFrame:
    """Return the quotes that trigger a signal under each variant, in one pass. ``variant`` is the variant's index.

    The rules compare a quote only with the previous one, so a qualifying quote is valid from its own tick until
    ``lapses_at``, when it is replaced or the previous quote leaves the lookback window. Conflicts only determine
    ``free_at``, when it becomes eligible. It is emitted at the first tick from then on, unless it has expired.
    """
    if len({(variant.lookback, variant.on_conflict) for variant in variants}) != 1:
        raise ValueError(
            "variants that are replayed together must share their lookback and on_conflict"
        )
    if only_at is not None and variants[0].on_conflict != "drop":
        raise ValueError("a replay that skips ticks supports only on_conflict='drop'")
    lookback = variants[0].lookback

    candidates = _with_lookback_expiry(quotes, lookback).filter(
        rules.momentum_entry(_get_loosest_thresholds(variants))
    )
    if len(variants) == 1:
        candidates = candidates.withColumn("variant", F.lit(0))
    else:
        matches = F.array(
            *(
                F.when(rules.momentum_entry(variant), index)
                for index, variant in enumerate(variants)
            )
        )
        candidates = candidates.withColumn(
            "variant", F.explode(F.array_compact(matches))
        )

    partition_keys = (*CONFLICT_KEYS, "variant")
    conflict_window = Window.partitionBy(*partition_keys)
    created_at = F.col("created_at")
    has_conflict = F.count("*").over(conflict_window) > 1
    if variants[0].on_conflict == "drop":
        eligible_at = F.when(
            has_conflict, F.min("lapses_at").over(conflict_window)
        ).otherwise(created_at)
        contested = F.lit(False)
    else:
        is_strongest = _strength_rank(partition_keys) == 1
        eligible_at = F.when(is_strongest, created_at).otherwise(
            created_at + interval(MICROSECOND)
        )
        contested = is_strongest & has_conflict
    eligible = candidates.withColumns(
        {"free_at": eligible_at, "contested": contested}
    ).filter("free_at < lapses_at")
    return _with_emitted_at(eligible, quotes, lookback, only_at).filter(
        "emitted_at < lapses_at"
    )


def _with_emitted_at(
    candidates: DataFrame,
    quotes: DataFrame,
    lookback: timedelta,
    only_at: DataFrame | None,
) -> DataFrame:
    """Add ``emitted_at``, the chain's first tick at or after ``free_at`` at which the strategy runs.

    If it runs at every tick, only the few delayed candidates need a tick lookup. The rest are salted to avoid skew.
    """
    needs_tick_lookup = (
        F.col("free_at") > F.col("created_at") if only_at is None else F.lit(True)
    )
    salted = candidates.withColumn(
        "salt", F.when(needs_tick_lookup, 0).otherwise(F.hash("strike", "created_at"))
    )
    run_ticks = (
        get_distinct_ticks(quotes) if only_at is None else only_at.select(*TICK_KEYS)
    ).withColumn("salt", F.lit(0))
    # Neither join side can be skewed unless the quotes are. Materialize them only then, to make sampling cheap.
    if (
        may_be_skewed := OverlappingSlices(after=lookback).outgrown_by(
            quotes, CHAIN_KEYS, "created_at"
        )
        is not None
    ):
        salted = materialize(salted)
        run_ticks = materialize(run_ticks)
    join_options = {"within": lookback, "forward": True, "may_crowd": may_be_skewed}
    joined = asof_join(
        salted,
        run_ticks,
        (*CHAIN_KEYS, "salt"),
        "free_at",
        "tick_at",
        into="tick",
        **join_options,
    )
    return joined.withColumn(
        "emitted_at",
        F.when(needs_tick_lookup, F.col("tick.tick_at")).otherwise(F.col("created_at")),
    )


def _get_loosest_thresholds(variants: Sequence[Momentum]) -> Momentum:
    """Return settings that accept every quote accepted by any of the variants."""
    return Momentum(
        **{
            field.name: min(getattr(v, field.name) for v in variants)
            for field in fields(Momentum)
        }
    )


def _with_lookback_expiry(quotes: DataFrame, lookback: timedelta) -> DataFrame:
    """Add the previous quote's values and ``lapses_at``, the time at which the comparison with that quote expires."""
    lapses_at = F.least(
        "replaced_at", F.col("prev_created_at") + interval(lookback + MICROSECOND)
    )
    with_adjacent = with_adjacent_quotes(
        quotes.selectExpr(*LIVE_QUOTES_SCHEMA), OverlappingSlices(lookback, lookback)
    )
    return (
        with_adjacent.withColumn("lapses_at", lapses_at)
        .filter("created_at < lapses_at")
        .drop("replaced_at")
    )


def _compute_breakout_emissions(
    quotes: DataFrame,
    strategy: Breakout,
    after: DataFrame | None,
    only_at: DataFrame | None,
) -> DataFrame:
    """Return each quote that triggers a breakout signal, at its first qualifying tick.

    Support and resistance levels move, so an unchanged quote can start to qualify at any tick while it is the latest.
    Most quotes only contribute to the levels, so only those that pass the prefilter carry their remaining columns.
    """
    level_columns = (*CONTRACT_KEYS, "created_at", "oi")
    payload_columns = [
        *(name for name in LIVE_QUOTES_SCHEMA if name not in level_columns),
        *(f"prev_{name}" for name in LAG_COLUMNS),
    ]

    def pack_payload(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mover",
            F.when(rules.breakout_prefilter(strategy), F.struct(*payload_columns)),
        ).drop(*payload_columns)

    live_quotes = with_levels(
        get_quotes_as_of_ticks(quotes, strategy.lookback, pack_payload)
    )
    within_lookback = F.col("tick_at") - F.col("mover.prev_created_at") <= interval(
        strategy.lookback
    )
    # A generator keeps the optimizer from copying the struct's definition into every use of its fields.
    candidates = live_quotes.filter(within_lookback).selectExpr(
        "* EXCEPT (mover)", "inline(array(mover))"
    )
    qualifying = candidates.filter(rules.breakout_entry(strategy))
    if only_at is not None:
        qualifying = qualifying.join(only_at, list(TICK_KEYS), "left_semi")
    emissions = _filter_new_emissions(
        qualifying.withColumnRenamed("tick_at", "emitted_at"), after
    )
    row_number = F.row_number().over(
        Window.partitionBy("quote_id").orderBy("emitted_at")
    )
    return emissions.withColumn("_attempt", row_number).filter("_attempt = 1")


def to_signals(
    emissions: DataFrame, strategy: Strategy, *extra_columns: str
) -> DataFrame:
    """Convert triggering quotes to signal rows. Values are rounded only here, and become null on overflow."""
    if isinstance(strategy, Breakout):
        label = rules.signal_label(2 * strategy.min_price_pct)
        score = rules.breakout_score(strategy)
        levels = {}
    else:
        label = rules.signal_label()
        score = rules.momentum_score()
        levels = dict.fromkeys(("support", "resistance"), F.lit(None).cast(STRIKE_TYPE))
    changes = {name: pct_change(measure) for measure, name in PCT_COLUMNS.items()}
    signal_columns = {
        "strategy": F.lit(strategy.name),
        "signal_type": label,
        "score": score,
        "strike_offset": strike_offset(),
    }
    output_exprs = (
        (
            f"try_cast({name} AS {data_type}) AS {name}"
            if name in SIGNAL_MEASURES
            else name
        )
        for name, data_type in REPLAYED_SIGNALS_SCHEMA.items()
    )
    return emissions.withColumns({**signal_columns, **changes, **levels}).selectExpr(
        *output_exprs, *extra_columns
    )


def with_signal_ids(signals: DataFrame, max_existing_id: int) -> DataFrame:
    """Assign unused ids to new signals. Numbering is per hash bucket, which leaves gaps but avoids a global sort."""
    bucket = F.pmod(F.xxhash64("quote_id"), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("quote_id"))
        .cast("bigint")
    )
    return signals.withColumn(
        "signal_id", (row_number - 1) * _ID_BUCKETS + bucket + (max_existing_id + 1)
    )
