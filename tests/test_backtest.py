"""Tests for backtesting, using price paths with hand-calculated results."""

from decimal import Decimal

from chaindesk.operators import backtest, performance, touches
from chaindesk.settings import PRESETS, Barriers
from chaindesk.sources.scratch import materialize
from tests.support.rows import at, frame, quote, make_quotes_df, signal, collect_tuples

PRICE_PATH = [
    quote(0, "50.40"),
    quote(30, "49.30"),
    quote(400, "48.90"),
    quote(4000, "55.40"),
    quote(4030, 10),
]


def make_signals_df(spark, rows):
    return frame(spark, "stored_signals", rows)


def test_presets_differ_in_barriers_and_entry_rounding(spark):
    paths_df = backtest.backtest_paths(
        make_signals_df(spark, [signal(0, "50.40")]),
        make_quotes_df(spark, PRICE_PATH),
        PRESETS,
    )
    assert collect_tuples(
        paths_df.filter("recency = 1"), "preset", "entry", "quote_id", "status"
    ) == [
        ("label", Decimal("50.40"), 4, "TARGET"),
        ("tight", 50, 4, "TARGET"),
        ("wide", 50, 3, "STOPLOSS"),
    ]
    assert collect_tuples(paths_df.groupBy("preset").count(), "preset", "count") == [
        ("label", 4),
        ("tight", 4),
        ("wide", 3),
    ]


def test_paths_can_include_all_quote_columns_and_detect_skew_once(spark, monkeypatch):
    monkeypatch.delattr(touches, "search_tiers")
    signals_df = make_signals_df(spark, [signal(0, "50.40")])
    quotes_df = make_quotes_df(spark, PRICE_PATH)
    paths_df = backtest.backtest_paths(
        signals_df, quotes_df, {"wide": PRESETS["wide"]}, also=quotes_df.columns
    )
    assert (
        collect_tuples(paths_df, *quotes_df.columns)
        == collect_tuples(quotes_df, *quotes_df.columns)[:3]
    )


def test_paths_include_null_prices_ties_at_exit_and_duplicate_signals(
    spark, either_plan
):
    quotes = [
        quote(0),
        quote(10, None),
        quote(400, 52),
        quote(400, None),
        quote(900, 49),
        quote(900, 48, side="pe"),
    ]
    signals_with_nulls = [
        signal(0, None),
        signal(0, underlying=None),
        signal(0, signal_id=None),
    ]
    signals = [
        signal(0),
        signal(500),
        *[signal(0, side="pe", signal_id=3)] * 2,
        *signals_with_nulls,
    ]
    paths_df = backtest.backtest_paths(
        make_signals_df(spark, signals), make_quotes_df(spark, quotes), PRESETS
    )
    assert collect_tuples(
        paths_df, "signal_id", "preset", "recency", "quote_id", "status"
    ) == [
        (1, "tight", 1, 4, "ACTIVE"),
        (1, "tight", 2, 3, "TARGET"),
        (1, "tight", 3, 2, "ACTIVE"),
        (1, "tight", 4, 1, "ACTIVE"),
        (1, "wide", 1, 5, "STOPLOSS"),
        *[(1, "wide", recency, 6 - recency, "ACTIVE") for recency in (2, 3, 4, 5)],
        (2, "wide", 1, 5, "STOPLOSS"),
        *[
            (3, preset, recency, 6, "STOPLOSS")
            for preset in ("tight", "wide")
            for recency in (1, 2)
        ],
    ]


def test_exit_uses_only_quotes_from_signal_time_to_end_of_day(spark, either_plan):
    quotes = [quote(10, 1), quote(20, None), quote(20, 50), quote(14 * 3600, 99)]
    signals = [
        signal(10),
        signal(10.000001),
        signal(0, side="CE"),
        signal(0, side="xx"),
        signal(0, None),
    ]
    labelled_df = backtest.label_signals(
        make_signals_df(spark, signals), make_quotes_df(spark, quotes)
    )
    assert collect_tuples(labelled_df, "signal_id", "side", "result") == [
        (1, "ce", "STOPLOSS"),
        (2, "ce", None),
        (3, "CE", "STOPLOSS"),
        (4, "xx", None),
        (5, "ce", None),
    ]


def test_grid_keeps_duplicate_signals_and_finds_no_exit_for_signals_with_nulls(
    spark, either_plan
):
    signals_with_nulls = [
        signal(0, None),
        signal(0, underlying=None),
        signal(0, signal_id=None),
    ]
    signals_df = make_signals_df(
        spark,
        [signal(0, "50.40"), signal(0, "50.40", signal_id=1), *signals_with_nulls],
    )
    grid_df = backtest.label_over_grid(
        signals_df,
        make_quotes_df(spark, [*PRICE_PATH, quote(10, None)]),
        stops=[1, 2],
        targets=[5],
    )
    assert collect_tuples(
        grid_df.filter("result IS NOT NULL"),
        "signal_id",
        "stop_points",
        "result",
        "points",
    ) == [
        *[(1, 1, "STOPLOSS", Decimal("-1.1"))] * 2,
        *[(1, 2, "TARGET", 5)] * 2,
    ]
    no_quotes_grid_df = backtest.label_over_grid(
        signals_df, make_quotes_df(spark, []), stops=[1, 2], targets=[5]
    )
    assert collect_tuples(no_quotes_grid_df, "result") == [(None,)] * 10


def test_supports_fractional_barriers(spark):
    barriers = Barriers(stop=Decimal("1.5"), target=9, entry_scale=1)
    labelled_df = backtest.label_signals(
        make_signals_df(spark, [signal(0, "50.35")]),
        make_quotes_df(spark, PRICE_PATH),
        barriers,
    )
    assert collect_tuples(labelled_df, "entry", "result", "points") == [
        (Decimal("50.4"), "STOPLOSS", Decimal("-1.5"))
    ]


def test_many_signals_and_quotes_at_same_timestamp_avoid_join_explosion(spark):
    def replicate_rows(df, id_column):
        return df.drop(id_column).selectExpr(
            "*", f"explode(sequence(1L, 100000L)) AS {id_column}"
        )

    signals_df = replicate_rows(make_signals_df(spark, [signal(0)]), "signal_id")
    quotes_df = replicate_rows(make_quotes_df(spark, [quote(0, 60)]), "quote_id")
    labelled_df = backtest.label_signals(
        materialize(signals_df), materialize(quotes_df)
    )
    assert collect_tuples(
        labelled_df.groupBy("exit_quote_id").count(), "exit_quote_id", "count"
    ) == [(1, 100_000)]


def test_trades_do_not_overlap_and_respect_daily_cap(spark):
    signals = [signal(10 * step) for step in range(60)]
    quotes = [quote(20 * step + 10, 60) for step in range(30)]
    outcomes_df = backtest.label_signals(
        make_signals_df(spark, signals), make_quotes_df(spark, quotes)
    )
    trades_df = performance.non_overlapping_trades(outcomes_df)
    assert collect_tuples(trades_df, "trade_no", "created_at") == [
        (step + 1, at(20 * step)) for step in range(16)
    ]
