"""Data quality checks and audits for the raw feed, quote history and stored signals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import (
    MINUTE,
    event_time,
    interval,
    is_market_open,
    period_index,
    seconds_between,
    trade_date,
)
from chaindesk.functions.columns import (
    any_of,
    null_as_false,
    all_positive,
    all_not_null,
)
from chaindesk.functions.contracts import is_call, is_complete
from chaindesk.operators.asof import asof_join
from chaindesk.operators.documents import all_legs, has_usable_iv
from chaindesk.operators.feed import nearest_expiry
from chaindesk.operators.ordered import collapse_runs, max_agg, min_agg, count_agg
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.schemas import CHAIN_KEYS, CONTRACT_KEYS
from chaindesk.settings import LOOKBACK, POLL_INTERVAL, MarketHours

_DEDUP_KEYS = (*CONTRACT_KEYS, "created_at")


def split_valid_invalid_quotes(
    quotes: DataFrame, hours: MarketHours = MarketHours()
) -> tuple[DataFrame, DataFrame]:
    """Split quotes into valid and invalid DataFrames. Invalid rows list their failed checks in ``faults``."""
    checks = {
        "INCOMPLETE": ~is_complete(),
        "BAD_PRICE": ~null_as_false(all_positive("last_price")),
        "BAD_IV": ~null_as_false(has_usable_iv()),
        "BAD_SIZE": ~null_as_false(F.expr("oi >= 0 AND volume >= 0")),
        "BAD_SPOT": ~null_as_false(all_positive("spot")),
        "CROSSED_BOOK": F.expr("top_bid_price > top_ask_price"),
        "EXPIRED": F.expr("date(created_at) > expiry"),
        "OFF_SESSION": ~is_market_open("created_at", hours),
    }
    is_invalid = null_as_false(any_of(checks.values()))
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, code) for code, condition in checks.items()))
    )
    return quotes.filter(~is_invalid), quotes.filter(is_invalid).withColumn(
        "faults", failed_checks
    )


def find_duplicate_groups(quotes: DataFrame) -> DataFrame:
    """Return ``survivor_id``, ``copies`` and a ``conflicting`` flag for each contract and timestamp with duplicates.

    The last loaded quote is retained, since the strategies treat it as the latest.
    """
    conflict_conditions = (
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in ("last_price", "oi", "volume", "iv")
    )
    groups = quotes.groupBy(*_DEDUP_KEYS).agg(
        F.max("quote_id").alias("survivor_id"),
        F.count("*").alias("copies"),
        F.expr(" OR ".join(conflict_conditions)).alias("conflicting"),
    )
    return groups.filter("copies > 1")


def deduplicate_quotes(quotes: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Keep one quote per contract and timestamp, adding ``copies`` and ``conflicting`` from its duplicate group."""
    deduplicated = quotes.join(duplicate_groups, list(_DEDUP_KEYS), "left").filter(
        "quote_id = coalesce(survivor_id, quote_id)"
    )
    return deduplicated.drop("survivor_id").fillna({"copies": 1, "conflicting": False})


def removed_quotes(quotes: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Map each quote removed by compaction to the ``survivor_id`` of the retained quote."""
    return (
        quotes.join(duplicate_groups, list(_DEDUP_KEYS))
        .filter("quote_id != survivor_id")
        .select("quote_id", "survivor_id")
    )


def summarize_snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Count duplicate snapshots, rejected snapshots and legs loaded as quotes, per underlying and trade date."""
    legs = all_legs(
        snapshots.filter(all_not_null("underlying", "fetched_at")).withColumn(
            "size", F.octet_length("payload")
        )
    )
    is_first_leg = is_call() & (F.coalesce("strike_position", F.lit(0)) == 0)
    is_usable = has_usable_iv()
    count_conditions = {
        "snapshots": is_first_leg,
        "rejected": is_first_leg & F.col("rejected"),
        "legs": F.isnotnull("strike_position"),
        "kept_legs": is_usable,
        "null_strikes": is_usable & F.isnull("strike"),
        "null_prices": is_usable & F.isnull("last_price"),
    }
    per_fetch = legs.groupBy(*CHAIN_KEYS, "fetched_at").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max("size").alias("size"),
    )
    snapshot_count, *other_counts = (
        F.sum(name).alias(name) for name in count_conditions
    )
    return per_fetch.groupBy("underlying", trade_date("fetched_at")).agg(
        snapshot_count,
        (F.sum("snapshots") - F.count("*")).alias("repeats"),
        *other_counts,
        F.max("size").cast("bigint").alias("max_payload_bytes"),
    )


def find_feed_gaps(
    quotes: DataFrame, gap_threshold: timedelta = MINUTE, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find intraday gaps longer than ``gap_threshold`` between a chain's ticks, flagging those over the lookback.

    Such a gap cannot fit within a time bucket of length ``gap_threshold``, so each bucket is pre-aggregated to its
    first and last tick.
    """
    buckets = quotes.groupBy(
        *CHAIN_KEYS, trade_date("created_at"), period_index("created_at", gap_threshold)
    ).agg(F.min("created_at").alias("gap_end"), F.max("created_at").alias("last_tick"))
    gap_start = F.lag("last_tick").over(
        Window.partitionBy(*CHAIN_KEYS, "trade_date").orderBy("gap_end")
    )
    gap = F.col("gap_end") - F.col("gap_start")
    return (
        buckets.withColumn("gap_start", gap_start)
        .filter(gap > interval(gap_threshold))
        .select(
            *CHAIN_KEYS,
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").cast("double").alias("gap_seconds"),
            (F.call_function("div", gap, interval(POLL_INTERVAL)) - 1)
            .cast("int")
            .alias("missed_polls"),
            (gap > interval(lookback)).alias("breaks_lookback"),
        )
    )


def sessionize_quotes(
    quotes: DataFrame,
    session_gap: timedelta = MINUTE,
    watermark_delay: timedelta = MINUTE,
) -> DataFrame:
    """Group each chain's quotes into sessions separated by gaps longer than ``session_gap``.

    When streaming, a session is emitted once any chain's event time is ``watermark_delay`` past its closing gap.
    """
    events = quotes.withColumn("event_time", event_time("created_at"))
    return (
        events.withWatermark("event_time", f"{watermark_delay.total_seconds()} seconds")
        .groupBy(
            *CHAIN_KEYS,
            F.session_window("event_time", f"{session_gap.total_seconds()} seconds"),
        )
        .agg(
            F.min("created_at").alias("quoted_from"),
            F.max("created_at").alias("silent_since"),
            F.count("*").alias("quotes"),
        )
        .drop("session_window")
    )


def frozen_feed_runs(snapshots: DataFrame, min_fetches: int = 3) -> DataFrame:
    """Find runs of at least ``min_fetches`` consecutive fetch times with identical payloads, per chain and trade date.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    order_cols = ["fetched_at", "snapshot_id"]
    digests = snapshots.filter(
        all_not_null(*CHAIN_KEYS, "fetched_at", "payload")
    ).select(
        *CHAIN_KEYS,
        trade_date("fetched_at"),
        *order_cols,
        F.unhex(F.sha2("payload", 256)).alias("digest"),
    )
    aggregates = {
        "first": min_agg(F.struct(*order_cols)),
        "ended_at": max_agg("fetched_at"),
        "snapshots": count_agg(),
    }
    runs = collapse_runs(
        digests,
        (*CHAIN_KEYS, "trade_date"),
        order_cols,
        aggregates,
        starts_with="digest",
    )
    return runs.filter(F.col("times") >= min_fetches).selectExpr(
        "first.snapshot_id AS first_snapshot_id",
        *CHAIN_KEYS,
        "first.fetched_at AS started_at",
        "ended_at",
        "snapshots",
    )


def expiry_roll_audit(snapshots: DataFrame, expiry_lists: DataFrame) -> DataFrame:
    """Check whether each chain's expiry was the nearest listed one as of its first snapshot on each trade date."""
    chain_days = (
        snapshots.filter(all_not_null(*CHAIN_KEYS, "fetched_at"))
        .groupBy(*CHAIN_KEYS, trade_date("fetched_at"))
        .agg(F.count("*").alias("snapshots"), F.min("fetched_at").alias("began_at"))
    )
    expiries = nearest_expiry(expiry_lists).filter("status = 'OK'").drop("status")
    list_id_desc = F.bitwise_not("list_id")
    verdict = """CASE
        WHEN expiry < trade_date THEN 'EXPIRED'
        WHEN listed IS NULL THEN 'NO_LIST'
        WHEN expiry = listed.nearest_expiry THEN 'NEAREST'
        ELSE 'OTHER'
    END AS verdict"""
    return asof_join(
        chain_days,
        expiries,
        ["underlying"],
        "began_at",
        "fetched_at",
        into="listed",
        ties=[list_id_desc],
    ).selectExpr(
        *CHAIN_KEYS,
        "trade_date",
        "snapshots",
        "listed.nearest_expiry AS listed_expiry",
        verdict,
    )


def audit_stored_signals(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile each signal with its source quote, even if incomplete, and report the first applicable ``finding``."""
    natural_key = "struct(underlying, expiry, strike, lower(side) AS side, created_at)"
    source_quotes = quotes.selectExpr(
        "quote_id", f"{natural_key} AS quote_identity", "last_price AS quote_price"
    )
    first_signals = signals.groupBy("quote_id").agg(
        F.min("signal_id").alias("first_signal_id")
    )
    finding = f"""CASE
        WHEN quote_identity IS NULL THEN 'NO_QUOTE'
        WHEN signal_id > first_signal_id THEN 'DUPLICATE'
        WHEN {natural_key} != quote_identity THEN 'KEY_MISMATCH'
        WHEN last_price IS DISTINCT FROM round(quote_price, 6) THEN 'PRICE_MISMATCH'
        ELSE 'OK'
    END AS finding"""
    joined = signals.join(
        prepare_for_skew_join(first_signals.join(source_quotes, "quote_id")),
        "quote_id",
        "left",
    )
    return joined.selectExpr("signal_id", "quote_id", finding, "quote_price")
