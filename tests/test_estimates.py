"""Test statistical estimates and numerical solvers against exact or independent calculations."""

import math
from datetime import datetime, time
from statistics import NormalDist

import numpy as np
import pytest

from chaindesk.models.bootstrap import edge_confidence
from chaindesk.operators.volatility import fit_iv_smile, solve_implied_volatility
from tests.support.rows import (
    EXPIRY,
    at,
    quote,
    make_quotes_df,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(params=["awkward_dir", "recorded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def option_price(side, spot, strike, years, volatility_pct):
    std_dev = volatility_pct / 100 * math.sqrt(years)
    cdf = NormalDist().cdf
    d1 = math.log(spot / strike) / std_dev + std_dev / 2
    call_price = spot * cdf(d1) - strike * cdf(d1 - std_dev)
    return call_price if side == "ce" else call_price - spot + strike


def years_to_expiry(row):
    return (
        datetime.combine(row["expiry"], time(15, 30)) - row["created_at"]
    ).total_seconds() / (365 * 86_400)


def test_implied_volatility_is_recovered_within_solver_bounds(spark):
    years = years_to_expiry({"expiry": EXPIRY, "created_at": at(0)})
    iv_pcts = [0.99, 1.01, 20, 499, 501]
    quotes = [
        quote(0, round(option_price("ce", 4150, 4150, years, iv_pct), 8), spot=4150)
        for iv_pct in iv_pcts
    ]
    solved = collect_tuples(
        solve_implied_volatility(make_quotes_df(spark, quotes)), "quote_id", "solved_iv"
    )
    assert [iv_pct for _, iv_pct in solved] == [
        None,
        *map(pytest.approx, iv_pcts[1:-1]),
        None,
    ]


def test_smile_fit_recovers_exact_quadratic_far_from_the_money(spark):
    moneyness = {
        strike: 100 * math.log(strike / 4120) for strike in range(5000, 5250, 50)
    }
    quotes = [
        quote(0, strike=strike, iv=round(20 - x / 2 + x * x / 10, 8))
        for strike, x in moneyness.items()
    ]
    (fit,) = collect_tuples(
        fit_iv_smile(make_quotes_df(spark, quotes)),
        "atm_level",
        "slope",
        "curvature",
        "rmse",
    )
    assert fit == pytest.approx((20, -0.5, 0.1, 0), abs=1e-5)


def test_blockwise_bootstrap_matches_resampling_all_units(spark, capsys):
    days = spark.range(103).selectExpr(
        "id", "to_timestamp_ntz(DATE '2025-01-01' + int(id)) AS created_at"
    )
    labels_expr = "stack(2, 'TREND', id, 'FLAT', 7L) AS (signal_type, points)"
    report = edge_confidence(
        days.selectExpr("*", "'ABC' AS underlying", "'TARGET' AS result", labels_expr),
        block_units=10,
    )
    flat, trend = collect_dicts(report.orderBy("signal_type"))
    assert (flat["std_error"], flat["low"], flat["high"]) == (0, 7, 7)
    assert trend["std_error"] == pytest.approx(
        np.arange(103).std() / math.sqrt(103), rel=0.05
    )
    assert (trend["low"] + trend["high"]) / 2 == pytest.approx(51, abs=0.5)
    report.explain()
    assert "sequence(" not in capsys.readouterr().out
