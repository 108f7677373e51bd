"""Heavy duplication on a few keys must change the plan only for those skewed keys and leave results unchanged."""

from random import Random

import pytest
from pyspark.sql import functions as F

from chaindesk.operators import ordered
from chaindesk.operators.quotes import quote_changes
from chaindesk.operators.sizing import (
    MAX_GROUP_ROWS,
    MAX_PAIRED_ROWS,
    estimate_input_bytes,
    estimate_input_rows,
    is_skewed,
)
from chaindesk.operators.strategies import replay_signals
from chaindesk.schemas import INPUT_SCHEMAS
from chaindesk.settings import Momentum
from chaindesk.sources.scratch import materialize
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import (
    make_payload,
    make_fetch,
    make_leg,
    quote,
    make_quotes_df,
    collect_tuples,
    write_tables,
)
from tests.support.sessions import NO_COALESCE_CONF

RISING_MEASURES = {"last_price": 51, "oi": 1010, "volume": 1030}
PUT = {"side": "pe", "delta": "-0.4"}
SKEWED_STRIKE_QUOTES = [quote(0), quote(0, **PUT)] * 200 + [
    quote(30, **RISING_MEASURES),
    quote(30, **RISING_MEASURES | PUT),
]
FLAT_CHAIN, RISEN_CHAIN = (
    make_payload({"4150": {"ce": make_leg(**changes), "pe": make_leg(**changes)}})
    for changes in ({}, RISING_MEASURES)
)
SKEW_AWARE_JOBS = """
    account_daily_results actionable_signals approx_change_quantiles backtest_paths bad_print_impact barrier_sweep
    chain_state decision_funnel decision_log edge_confidence equity_drawdown expiry_roll_audit fetches_to_orders
    frozen_feed_runs iv_term_spread journal_reconciliation label_signals level_breaches non_overlapping_trades
    order_decisions order_requests outcome_cube position_episodes preset_scorecard process_snapshot_backlog
    quote_changes repair_late_signals replay_breakout_signals replay_momentum_signals rule_hits score_deciles
    screened_momentum_signals sequence_backlog signal_excursions signal_markouts signal_outcome_model
    spread_adjusted_outcomes strategy_comparison stream_breakout_signals stream_fetches_to_orders
    stream_momentum_signals stream_order_decisions stream_signal_outcomes stream_snapshot_signals
    stream_unanswered_requests strongest_side_signals support_resistance threshold_sweep trade_limit_audit
    trade_slippage walk_forward_barriers
""".split()


def limits(partitions=8):
    """Return a Spark config with thresholds that flag the heavily duplicated keys, and few others, as skewed."""
    return {
        MAX_GROUP_ROWS: "100",
        MAX_PAIRED_ROWS: "50",
        "spark.sql.shuffle.partitions": str(partitions),
        **NO_COALESCE_CONF,
    }


@pytest.fixture(scope="module")
def flooded_strike_dir(tmp_path_factory):
    """Write a skewed strike whose call and put both rise and conflict, and an unskewed chain where only a call rises."""
    unskewed_quotes = [
        quote(0, underlying="XYZ"),
        quote(300, **RISING_MEASURES, underlying="XYZ"),
    ]
    fetches = [make_fetch(0, FLAT_CHAIN)] * 200 + [make_fetch(30, RISEN_CHAIN)]
    rising_call_payload = make_payload({"4150": {"ce": make_leg(**RISING_MEASURES)}})
    fetches += [
        make_fetch(0, FLAT_CHAIN, underlying="XYZ"),
        make_fetch(30, rising_call_payload, underlying="XYZ"),
    ]
    instruments = [
        {"security_id": "77", "display_name": f"{name} 06 MAR 4150 CALL"}
        for name in ("ABC", "XYZ")
    ]
    tables = {
        "option_quotes": SKEWED_STRIKE_QUOTES + unskewed_quotes,
        "chain_snapshots": fetches,
        "chain_fetches": fetches,
    }
    return write_tables(
        tmp_path_factory.mktemp("flooded_strike"), instruments=instruments, **tables
    )


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write the edge-case tables, duplicating three rows of each (except instruments) 200 times with new IDs."""
    tables = generate_edge_case_tables(seed=2)
    for name in tables.keys() - {"instruments"}:
        duplicates = Random(name).sample(tables[name], 3) * 200
        tables[name] += [
            row | {next(iter(INPUT_SCHEMAS[name])): 10**6 + index}
            for index, row in enumerate(duplicates)
        ]
    return write_tables(tmp_path_factory.mktemp("flooded"), **tables)


@pytest.mark.parametrize("partitions", [8, 32])
def test_call_put_conflict_is_detected_under_skew(spark, configure, partitions):
    configure(limits(partitions))
    quotes = make_quotes_df(spark, SKEWED_STRIKE_QUOTES)
    assert replay_signals(quotes).collect() == []
    assert collect_tuples(
        replay_signals(quotes, Momentum(on_conflict="strongest")), "side"
    ) == [("ce",)]


def test_only_skewed_contract_is_materialized(spark, configure, monkeypatch):
    configure(limits())
    materialized = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    unskewed_quotes = [
        quote(900 * step, strike=strike)
        for step in range(1, 20)
        for strike in (4100, 4150, 4200)
    ]
    assert quote_changes(
        make_quotes_df(spark, [quote(0)] * 500 + unskewed_quotes)
    ).count() == 500 + len(unskewed_quotes)
    assert [
        collect_tuples(df.groupBy("strike").count(), "strike", "count")
        for df in materialized
    ] == [[(4150, 500 + 19)]]

    ordered.running(
        make_quotes_df(spark, [quote(0)] * 500 + unskewed_quotes),
        ["strike"],
        ["created_at"],
        {"n": ordered.count_agg()},
    )
    assert materialized[-1].count() == 500


def test_skew_is_detected_in_highly_compressed_input(spark):
    duplicates_df = materialize(
        spark.range(9_000_000).select(F.lit("ABC").alias("underlying"))
    )
    assert estimate_input_bytes(duplicates_df) < 100_000
    assert estimate_input_rows(duplicates_df) == 9_000_000
    assert is_skewed(duplicates_df, ["underlying"])


def test_parquet_footer_row_count_handles_special_characters_in_path(spark, tmp_path):
    folder = str(tmp_path / "50% of a name+")
    spark.range(7).write.parquet(folder)
    assert estimate_input_rows(spark.read.parquet(folder).union(spark.range(3))) == 10
