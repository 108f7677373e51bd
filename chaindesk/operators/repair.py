"""Incremental correction of replayed signals for late-arriving quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import SECOND, period_index
from chaindesk.functions.columns import null_as_false
from chaindesk.operators.ordered import min_agg, running
from chaindesk.operators.screens import check_full_window
from chaindesk.operators.strategies import replay_signals
from chaindesk.schemas import CHAIN_KEYS, REPLAYED_SIGNALS_SCHEMA
from chaindesk.settings import Momentum, Strategy


def find_late_id_thresholds(quotes: DataFrame) -> DataFrame:
    """For each tick with late quotes, return the ID above which a quote is late: the minimum ID of any later tick."""
    ticks = quotes.groupBy(*CHAIN_KEYS, "created_at").agg(
        F.min("quote_id").alias("first"), F.max("quote_id").alias("last")
    )
    thresholds = running(
        ticks,
        CHAIN_KEYS,
        ["created_at"],
        {"overtaken_by": min_agg("first")},
        backward=True,
        exclusive=True,
    )
    return thresholds.filter("overtaken_by < last").select(
        *CHAIN_KEYS, "created_at", "overtaken_by"
    )


def flag_late_quotes(quotes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true if a quote of the same chain with a later timestamp arrived first."""
    joined = quotes.join(thresholds, [*CHAIN_KEYS, "created_at"], "left")
    return joined.withColumn(
        "is_late", null_as_false(F.col("overtaken_by") < F.col("quote_id"))
    ).drop("overtaken_by")


def compute_signal_corrections(
    stored_signals: DataFrame,
    quotes: DataFrame,
    changed_ticks: DataFrame,
    strategy: Strategy = Momentum(),
) -> DataFrame:
    """Diff stored signals against a full replay, returning ``old`` and ``new`` structs that are null where absent.

    ``changed_ticks`` holds the chain keys and ``created_at`` of the late quotes. Only signals near those are compared.
    """
    existing = _filter_near_changes(
        stored_signals, changed_ticks, strategy.lookback, reach=1
    )
    old, new = (
        signals.select("quote_id", F.struct(*REPLAYED_SIGNALS_SCHEMA).alias(name))
        for name, signals in (
            ("old", existing),
            ("new", replay_affected_signals(quotes, changed_ticks, strategy)),
        )
    )
    return old.join(new, "quote_id", "full").filter("old IS DISTINCT FROM new")


def replay_affected_signals(
    quotes: DataFrame,
    changed_ticks: DataFrame,
    strategy: Strategy,
    full_window_rows: int | None = None,
) -> DataFrame:
    """Recompute the subset of a full replay that new quotes at ``changed_ticks`` (chain, ``created_at``) can affect.

    A signal depends only on quotes within one lookback of its own quote, so other chains and time ranges are skipped.
    """
    nearby_quotes = _filter_near_changes(
        quotes, changed_ticks, strategy.lookback, reach=2
    )
    eligible_ticks = None
    if full_window_rows is not None:
        eligible_ticks = check_full_window(
            nearby_quotes, full_window_rows, strategy.lookback
        ).filter("passes")
    return _filter_near_changes(
        replay_signals(nearby_quotes, strategy, only_at=eligible_ticks),
        changed_ticks,
        strategy.lookback,
        reach=1,
    )


def _filter_near_changes(
    df: DataFrame, changed_ticks: DataFrame, lookback: timedelta, reach: int
) -> DataFrame:
    """Keep rows within ``reach`` time buckets of a changed tick in their chain. Buckets are just over one lookback long."""
    bucket = period_index("created_at", (lookback // SECOND + 1) * SECOND)
    affected_buckets = changed_ticks.select(
        *CHAIN_KEYS,
        F.explode(F.sequence(bucket - reach, bucket + reach)).alias("_cell"),
    ).distinct()
    return (
        df.withColumn("_cell", bucket)
        .join(affected_buckets, [*CHAIN_KEYS, "_cell"], "left_semi")
        .drop("_cell")
    )


def describe_corrections(corrections: DataFrame) -> DataFrame:
    """Return a change log of the corrections relevant to traders: inserts, deletes, and score or emission time updates."""
    return corrections.filter(
        "NOT (old.score <=> new.score AND old.emitted_at <=> new.emitted_at)"
    ).selectExpr(
        "quote_id",
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change",
        *(
            f"{version}.{name} AS {version}_{name}"
            for version in ("old", "new")
            for name in ("score", "emitted_at")
        ),
    )
