"""Data quality checks and cleanup jobs for the recorded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.functions.contracts import is_complete
from chaindesk.operators import coverage, instruments, quality
from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.operators.sizing import spread
from chaindesk.plans.inputs import read_complete_quotes
from chaindesk.schemas import CONTRACT_KEYS
from chaindesk.sources.inputs import validate_input_schemas, read_input
from chaindesk.sources.scratch import materialize
from chaindesk.sources.warehouse import Warehouse


def validate_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid quotes to separate tables, and return one row per rule violation."""
    validate_input_schemas(spark, data_dir, "option_quotes")
    warehouse = Warehouse(spark, out_dir)
    valid_quotes, invalid_quotes = quality.split_valid_invalid_quotes(
        read_input(spark, data_dir, "option_quotes")
    )
    warehouse.clean_quotes.insert_new(valid_quotes, in_time_order=True)
    warehouse.faulty_quotes.insert_new(invalid_quotes)
    return warehouse.faulty_quotes.read().select(
        "quote_id", F.explode("faults").alias("fault")
    )


def compact_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the quote history after repeated loads, and keep an audit trail of the removed rows."""
    warehouse = Warehouse(spark, out_dir)
    quotes = read_input(spark, data_dir, "option_quotes")
    warehouse.incomplete_quotes.insert_new(quotes.filter(~is_complete()))
    duplicate_groups = materialize(
        quality.find_duplicate_groups(filter_complete_rows(quotes))
    )
    warehouse.removed_quotes.replace(
        quality.removed_quotes(filter_complete_rows(quotes), duplicate_groups)
    )
    warehouse.compacted_quotes.replace(
        quality.deduplicate_quotes(filter_complete_rows(quotes), duplicate_groups)
    )
    deduplicated = warehouse.compacted_quotes.read()
    return deduplicated.select(
        "quote_id", *CONTRACT_KEYS, "created_at", "last_price", "copies", "conflicting"
    )


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the raw feed was rejected, duplicated or filtered out, per underlying and day."""
    return quality.summarize_snapshot_quality(
        spread(read_input(spark, data_dir, "chain_snapshots"))
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the quote history, and flag those long enough to leave the strategies without lookback data."""
    return quality.find_feed_gaps(read_complete_quotes(spark, data_dir))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which the feed repeatedly returned the same payload."""
    return quality.frozen_feed_runs(read_input(spark, data_dir, "chain_snapshots"))


def expiry_roll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's tracked expiry was the nearest one, a different one or already expired."""
    snapshots = read_input(spark, data_dir, "chain_snapshots")
    expiry_lists = read_input(spark, data_dir, "expiry_lists")
    return quality.expiry_roll_audit(snapshots, expiry_lists)


def contract_instrument_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each quoted contract to the broker's security ID, reporting missing and ambiguous matches."""
    broker_instruments = read_input(spark, data_dir, "instruments")
    return instruments.contract_instrument_map(
        read_complete_quotes(spark, data_dir), broker_instruments
    )


def stored_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored signals against the source quotes they reference."""
    signals = read_input(spark, data_dir, "stored_signals")
    quotes = read_input(spark, data_dir, "option_quotes")
    return quality.audit_stored_signals(signals, quotes)


def approx_quote_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct contract and contract-minute counts from stored daily sketches.

    Summaries for the input dates are upserted. Those for other dates are retained and included in the report.
    """
    summaries = Warehouse(spark, out_dir).coverage_summaries
    summaries.merge(coverage.daily_coverage(read_complete_quotes(spark, data_dir)))
    return coverage.coverage_report(summaries.read())
