"""Raw feed ingestion: response validation, snapshot backlog ordering and expiry selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import (
    MINUTE,
    is_market_open,
    period_start,
    session_cutoffs,
    strict_date,
)
from chaindesk.functions.columns import null_as_false, http_ok, all_not_null
from chaindesk.functions.json_text import parse_object
from chaindesk.operators.ordered import min_agg, count_agg, running
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.schemas import CHAIN_KEYS, RAW_SNAPSHOTS_SCHEMA
from chaindesk.settings import MarketHours

LANDED = "LANDED"


def validate_fetches(
    fetches: DataFrame, hours: MarketHours = MarketHours()
) -> DataFrame:
    """Add each response's ``expiry``, its ``outcome`` (LANDED or the first rejection reason) and ``may_order``."""
    may_store, may_order = session_cutoffs("fetched_at", hours)
    outcome = (
        F.when(~all_not_null("underlying", "expiry", "fetched_at"), "INCOMPLETE")
        .when(~is_market_open("fetched_at", hours), "MARKET_CLOSED")
        .when(~http_ok(), "HTTP_ERROR")
        .when(~may_store, "PAST_CUTOFF")
        .otherwise(LANDED)
    )
    return (
        fetches.withColumn("expiry", strict_date(F.trim("expiry_text")))
        .withColumn("outcome", outcome)
        .withColumn(
            "may_order", null_as_false((F.col("outcome") == LANDED) & may_order)
        )
    )


def land_snapshots(fetches: DataFrame, hours: MarketHours = MarketHours()) -> DataFrame:
    """Convert valid responses to pending raw snapshots, leaving their payloads unchanged."""
    landed = validate_fetches(fetches, hours).filter(F.col("outcome") == LANDED)
    pending_columns = {
        "snapshot_id": F.col("fetch_id"),
        "is_processed": F.lit(None).cast("int"),
    }
    return landed.withColumns(pending_columns).selectExpr(*RAW_SNAPSHOTS_SCHEMA)


def pending_snapshots(
    snapshots: DataFrame, processed_markers: DataFrame | None = None
) -> DataFrame:
    """Return the snapshots whose ``is_processed`` flag is null or 0 and that have no processed marker."""
    pending = snapshots.filter("is_processed IS NULL OR is_processed = 0")
    return (
        pending
        if processed_markers is None
        else pending.join(processed_markers, "snapshot_id", "left_anti")
    )


def deduplicate_pending_snapshots(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag new snapshots as processed, except the first of each chain and minute that has no stored pending one."""
    existing = first_snapshot_per_minute(pending_snapshots(stored))
    new_pending = first_snapshot_per_minute(landed).join(
        existing, [*CHAIN_KEYS, "minute_start"], "left_anti"
    )
    marked = landed.join(
        new_pending.select("snapshot_id", "minute_start"), "snapshot_id", "left"
    )
    return marked.withColumn("is_processed", F.when(F.isnull("minute_start"), 1)).drop(
        "minute_start"
    )


def sequence_backlog(snapshots: DataFrame) -> DataFrame:
    """Number each chain's pending snapshots in fetch order, and flag those that arrived after a later fetch."""
    # Wrap the chain keys in a struct to make the join null-safe.
    queue = pending_snapshots(snapshots).select(
        "snapshot_id", F.struct(*CHAIN_KEYS).alias("chain"), "fetched_at"
    )
    lengths = queue.groupBy("chain").agg(F.count("*").alias("queue_length"))
    suffix_aggs = {"remaining": count_agg(), "first_arrival": min_agg("snapshot_id")}
    return (
        running(
            queue, ["chain"], ["fetched_at", "snapshot_id"], suffix_aggs, backward=True
        )
        .join(prepare_for_skew_join(lengths), "chain")
        .selectExpr(
            "snapshot_id",
            "chain.*",
            "fetched_at",
            "queue_length - remaining + 1 AS queue_no",
            "queue_length",
            "fetched_at IS NOT NULL AND first_arrival < snapshot_id AS arrived_late",
        )
    )


def first_snapshot_per_minute(snapshots: DataFrame) -> DataFrame:
    """Return the first snapshot of each chain and calendar minute, with the number of duplicates dropped."""
    return (
        snapshots.filter(all_not_null(*CHAIN_KEYS, "fetched_at"))
        .groupBy(*CHAIN_KEYS, period_start("fetched_at", MINUTE).alias("minute_start"))
        .agg(
            F.min(F.struct("fetched_at", "snapshot_id")).alias("kept"),
            (F.count("*") - 1).alias("dropped"),
        )
        .select(
            *CHAIN_KEYS,
            "minute_start",
            "kept.snapshot_id",
            "kept.fetched_at",
            "dropped"
        )
    )


def nearest_expiry(expiry_lists: DataFrame) -> DataFrame:
    """Return the earliest date of each list, even if it is in the past. Any invalid element makes the list INVALID."""

    def summarize_expiries(dates):
        all_valid = F.forall(dates, F.isnotnull)
        status = (
            F.when(F.size(dates) == 0, "EMPTY")
            .when(all_valid, "OK")
            .otherwise("INVALID")
        )
        return F.struct(
            status.alias("status"),
            F.when(all_valid, F.array_min(dates)).alias("nearest_expiry"),
        )

    dates = F.transform(
        parse_object("payload", "data: array<string>")["data"], strict_date
    )
    return expiry_lists.select(
        "list_id",
        "underlying",
        "fetched_at",
        F.inline(F.transform(F.array(dates), summarize_expiries)),
    )
