"""Strategy research: rule hits, change distributions, strategy comparisons and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions import rules
from chaindesk.functions.changes import PCT_COLUMNS
from chaindesk.functions.columns import any_of, null_as_false
from chaindesk.operators.backtest import label_signals
from chaindesk.operators.performance import scorecard_aggregates
from chaindesk.operators.quotes import (
    LAG_COLUMNS,
    filter_with_previous,
    with_pct_changes,
)
from chaindesk.operators.state import chain_state, support_resistance
from chaindesk.operators.strategies import compute_momentum_emissions, replay_signals
from chaindesk.schemas import CONTRACT_KEYS, SIGNAL_MEASURES, TICK_KEYS
from chaindesk.settings import Breakout, Momentum
from chaindesk.sources.scratch import materialize

_ENTRY_COLUMNS = ("signal_id", *CONTRACT_KEYS, "created_at", "last_price")


def rule_hits(
    quotes: DataFrame, momentum: Momentum = Momentum(), breakout: Breakout = Breakout()
) -> DataFrame:
    """Return the quotes that match an entry rule at their own tick, with a flag for each of the five rules."""
    flags = {
        "buildup": rules.buildup_rule(momentum),
        "burst": rules.burst_rule(momentum),
        "breakout": rules.breakout_rule(breakout),
        "continuation": rules.continuation_rule(breakout),
        "reversal": rules.reversal_rule(breakout),
    }
    # Prefilter so that only the few quotes with large enough changes are joined to support and resistance levels.
    is_candidate = rules.momentum_entry(momentum) | rules.breakout_prefilter(breakout)
    paired = filter_with_previous(
        quotes.select(*CONTRACT_KEYS, *LAG_COLUMNS, "delta"), momentum.lookback
    )
    candidates = paired.filter(is_candidate).withColumnRenamed("created_at", "tick_at")
    return (
        candidates.join(
            support_resistance(chain_state(quotes, breakout.lookback)), list(TICK_KEYS)
        )
        .select(
            "quote_id",
            *(null_as_false(rule).alias(name) for name, rule in flags.items()),
        )
        .filter(any_of(map(F.col, flags)))
    )


def compute_change_quantiles(
    quotes: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of tick-to-tick changes per underlying, with a relative rank error of at most ``1 / accuracy``."""
    measures = list(PCT_COLUMNS.values())
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, fractions, accuracy).alias("at"),
        ).alias(name)
        for name in measures
    )
    quantiles = (
        f"summary.at[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return (
        with_pct_changes(
            filter_with_previous(quotes.select(*CONTRACT_KEYS, *LAG_COLUMNS))
        )
        .groupBy("underlying")
        .agg(*summaries)
        .unpivot("underlying", measures, "measure", "summary")
        .filter("summary.n > 0")
        .selectExpr("underlying", "measure", "summary.n", *quantiles)
    )


def strategy_comparison(
    quotes: DataFrame, momentum: Momentum = Momentum(), breakout: Breakout = Breakout()
) -> DataFrame:
    """Compute a scorecard per underlying for quotes that trigger momentum only, breakout only, or both strategies."""
    momentum_entries, breakout_entries = (
        _to_entries(replay_signals(quotes, strategy), "strategy")
        for strategy in (momentum, breakout)
    )
    source = F.expr(
        "if(count(*) > 1, 'BOTH', upper(min(strategy)) || '_ONLY') AS source"
    )
    entries = materialize(
        momentum_entries.unionByName(breakout_entries)
        .groupBy(*_ENTRY_COLUMNS)
        .agg(source)
    )
    return (
        label_signals(entries, quotes)
        .groupBy("underlying", "source")
        .agg(*scorecard_aggregates())
    )


def threshold_sweep(quotes: DataFrame, variants: Sequence[Momentum]) -> DataFrame:
    """Compute a scorecard per momentum variant. All variants share one replay, and each quote is backtested once."""
    variant_entries = _to_entries(
        compute_momentum_emissions(quotes, variants), "variant"
    )
    entries = materialize(
        variant_entries.groupBy(*_ENTRY_COLUMNS).agg(
            F.collect_list("variant").alias("variants")
        )
    )
    outcomes = label_signals(entries, quotes).withColumn(
        "variant", F.explode("variants")
    )
    # Add a placeholder row per variant so that variants with no signals still appear in the report.
    placeholders = quotes.sparkSession.range(len(variants), numPartitions=1).selectExpr(
        "int(id) AS variant"
    )
    scorecards = (
        outcomes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("variant")
        .agg(*scorecard_aggregates())
    )

    threshold_types = {
        "min_price_pct": "decimal(6,3)",
        "min_oi_pct": "decimal(6,3)",
        "min_volume": "bigint",
    }
    threshold_cols = [
        F.lit([getattr(variant, name) for variant in variants])[F.col("variant")]
        .cast(data_type)
        .alias(name)
        for name, data_type in threshold_types.items()
    ]
    return scorecards.select(*threshold_cols, "*").drop("variant")


def _to_entries(signals: DataFrame, *extra_cols: str) -> DataFrame:
    stored_price = F.col("last_price").cast(SIGNAL_MEASURES["last_price"])
    return signals.withColumns(
        {"signal_id": F.col("quote_id"), "last_price": stored_price}
    ).select(*_ENTRY_COLUMNS, *extra_cols)
