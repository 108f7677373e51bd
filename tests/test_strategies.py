"""Test strategies against hand-calculated cases, and replays against a naive reference implementation."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from chaindesk.operators.strategies import (
    breakout_signals,
    momentum_signals,
    replay_signals,
)
from chaindesk.settings import Breakout, Momentum
from tests.support import naive
from tests.support.awkward import generate_edge_case_quotes
from tests.support.rows import (
    at,
    frame,
    quote,
    make_quotes_df,
    collect_dicts,
    collect_tuples,
)

RISING_MEASURES = {"last_price": 51, "oi": 1010, "volume": 1030}
PUT = {"side": "pe", "delta": "-0.4"}
BOTH_SIDES_RISE = [
    quote(0),
    quote(0, **PUT),
    quote(30, **RISING_MEASURES),
    quote(30, **RISING_MEASURES | PUT | {"oi": 1020}),
]


def signals_by_case(spark, cases, strategy):
    """Return signals keyed by case name, replaying each case as a separate chain with that name as its underlying."""
    quotes = make_quotes_df(
        spark,
        [row | {"underlying": name} for name, rows in cases.items() for row in rows],
    )
    return {
        row["underlying"]: row
        for row in collect_dicts(replay_signals(quotes, strategy))
    }


def test_momentum_thresholds_and_scores(spark):
    cases = {
        "buildup": [quote(0), quote(30, **RISING_MEASURES)],
        "price on the threshold": [
            quote(0),
            quote(30, **RISING_MEASURES | {"last_price": "50.40"}),
        ],
        "delta on the threshold": [
            quote(0),
            quote(30, **RISING_MEASURES, delta="0.25"),
        ],
        "call with negative delta": [
            quote(0),
            quote(30, **RISING_MEASURES, delta="-0.4"),
        ],
        "burst": [quote(0, volume=100), quote(30, 51, oi=900, volume=110)],
        "burst without open interest": [
            quote(0, volume=100),
            quote(30, 51, oi=None, volume=110),
        ],
        "just in the lookback": [quote(0), quote(600, **RISING_MEASURES)],
        "just out of it": [quote(0), quote(600.000001, **RISING_MEASURES)],
        "from a zero price": [quote(0, 0), quote(30, **RISING_MEASURES)],
        "overflow": [quote(0, volume=75), quote(30, 51, volume=150_000)],
        "thirds that add up to a half": [
            quote(0, 150, volume=3000),
            quote(30, "152.00015", volume=3200),
        ],
        "extreme sizes": [
            quote(0, oi=-(2**63), volume=1),
            quote(30, 51, oi=2**63 - 1, volume=2**63 - 1),
        ],
    }
    signals = signals_by_case(spark, cases, Momentum())
    assert {name: row["score"] for name, row in signals.items()} == {
        "buildup": Decimal("1.9"),
        "burst": Decimal("6"),
        "burst without open interest": None,
        "just in the lookback": Decimal("1.9"),
        "overflow": None,
        "thirds that add up to a half": Decimal("2.0001"),
        "extreme sizes": None,
    }
    assert signals["overflow"]["volume_pct"] is None
    expected = {
        "prev_last_price": 50,
        "price_pct": 2,
        "prev_oi": 1000,
        "oi_pct": 1,
        "volume_pct": 3,
        "iv_pct": 0,
    }
    assert {name: signals["buildup"][name] for name in expected} == expected


def test_strike_offset_is_relative_to_first_strike_strictly_above_spot(spark):
    cases = {
        str(spot): [quote(0), quote(30, **RISING_MEASURES, spot=spot)]
        for spot in ("4099.99", "4100", "4150")
    }
    offsets = {
        spot: row["strike_offset"]
        for spot, row in signals_by_case(spark, cases, Momentum()).items()
    }
    assert offsets == {"4099.99": 50, "4100": 0, "4150": -50}


def test_breakout_labels_and_scores(spark):
    resistance_quote = quote(0, strike=4200, oi=9000)
    cases = {
        "strong": [quote(0), quote(30, "52.5", oi=1020, volume=1100)],
        "exactly four percent": [quote(0), quote(30, 52, oi=1020, volume=1100)],
        "below resistance": [
            resistance_quote,
            quote(0),
            quote(30, 52, oi=1020, volume=1100),
        ],
        "continuation": [
            resistance_quote,
            quote(0),
            quote(30, 52, oi=1020, volume=1500, iv="10.2"),
        ],
    }
    signals = signals_by_case(spark, cases, Breakout())
    assert {
        name: (row["signal_type"], row["score"], row["resistance"])
        for name, row in signals.items()
    } == {
        "strong": ("BUY_CE_STRONG", Decimal("2"), 4150),
        "exactly four percent": ("BUY_CE", Decimal("1.8"), 4150),
        "continuation": ("BUY_CE", Decimal("2.6"), 4200),
    }


def test_blocked_side_emits_signal_once_opposite_side_stops_qualifying(spark):
    assert replay_signals(make_quotes_df(spark, BOTH_SIDES_RISE)).isEmpty()
    signals = replay_signals(
        make_quotes_df(spark, [*BOTH_SIDES_RISE, quote(60, **RISING_MEASURES | PUT)])
    )
    assert collect_tuples(signals, "side", "created_at", "emitted_at") == [
        ("ce", at(30), at(60))
    ]


def test_stale_quote_emits_signal_when_resistance_moves_to_its_strike(spark):
    quotes = [
        quote(0, strike=4200, oi=9000),
        quote(0),
        quote(30, **RISING_MEASURES),
        quote(90, strike=4200, oi=10),
    ]
    signals = replay_signals(make_quotes_df(spark, quotes), Breakout())
    assert collect_tuples(signals, "created_at", "emitted_at", "resistance") == [
        (at(30), at(90), 4150)
    ]


def test_already_signalled_quote_neither_emits_nor_blocks_at_latest_tick(spark):
    quotes = make_quotes_df(spark, BOTH_SIDES_RISE)
    existing_signals = frame(spark, "stored_signals", [{"quote_id": 3}])
    assert momentum_signals(quotes).isEmpty()
    assert collect_tuples(momentum_signals(quotes, existing_signals), "side") == [
        ("pe",)
    ]
    assert collect_tuples(
        momentum_signals(quotes, strategy=Momentum(on_conflict="strongest")), "side"
    ) == [("pe",)]
    assert collect_tuples(breakout_signals(quotes), "side") == [("ce",), ("pe",)]


@pytest.mark.parametrize(
    "strategy",
    [
        Momentum(on_conflict="strongest"),
        Momentum(
            min_price_pct=Decimal(0), min_volume=1000, lookback=timedelta(seconds=60)
        ),
        Breakout(
            min_price_pct=Decimal("0.3"),
            min_oi_pct=Decimal(0),
            lookback=timedelta(seconds=90),
        ),
    ],
    ids=["strongest side", "short momentum", "loose breakout"],
)
def test_replay_matches_tick_by_tick_evaluation(spark, either_plan, strategy):
    quotes = make_quotes_df(spark, generate_edge_case_quotes(Random(2)))
    expected = naive.reference_emissions(collect_dicts(quotes), "created_at", strategy)
    assert len(expected) > 50
    assert collect_tuples(
        replay_signals(quotes, strategy), "quote_id", "emitted_at"
    ) == sorted(expected.items())


def test_strategy_settings_reject_invalid_values():
    with pytest.raises(ValueError, match="min_price_pct"):
        Momentum(min_price_pct=Decimal(-1))
    with pytest.raises(TypeError, match="min_oi_pct"):
        Breakout(min_oi_pct=0.1)
    with pytest.raises(ValueError, match="on_conflict"):
        Momentum(on_conflict="both")
