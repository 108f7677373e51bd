"""Tests for the pre-trade checks a signal must pass to become an order. All broker responses are synthetic."""

import json
from datetime import time
from decimal import Decimal

from pyspark.sql import functions as F

from chaindesk.operators import orders
from chaindesk.settings import OrderSettings
from chaindesk.sources.scratch import materialize
from chaindesk.sources.tables import Period
from tests.support.rows import at, frame, signal, collect_tuples

LISTED_INSTRUMENTS = [{"security_id": "77", "display_name": "abc 06 mar 4150 call "}]


def decide(
    spark,
    poll_times,
    signals,
    trade_times=(),
    position_lists=(),
    ordering=OrderSettings(),
):
    polls = [
        {"account_id": 1, "underlying": "ABC", "polled_at": at(seconds)}
        for seconds in poll_times
    ]
    trades = [
        {"account_id": 1, "route_key": 3, "recorded_at": at(seconds)}
        for seconds in trade_times
    ]
    position_rows = [
        {
            "account_id": 1,
            "observed_at": at(seconds),
            "http_status": status,
            "payload": payload,
        }
        for seconds, status, payload in position_lists
    ]
    records = orders.Records(
        frame(spark, "stored_signals", signals),
        frame(spark, "instruments", LISTED_INSTRUMENTS),
        frame(spark, "journal_entries", trades),
        frame(spark, "position_lists", position_rows),
    )
    return orders.order_decisions(frame(spark, "order_polls", polls), records, ordering)


def collect_decisions(decisions):
    return [
        decision for _, decision in collect_tuples(decisions, "poll_id", "decision")
    ]


def test_signal_is_valid_from_emission_until_one_minute_old(spark):
    decisions = decide(
        spark, [4.999999, 5, 60, 60.000001], [signal(0, emitted_at=at(5))]
    )
    assert collect_decisions(decisions) == ["NO_SIGNAL", "ORDER", "ORDER", "NO_SIGNAL"]


def test_unlisted_instrument_does_not_fall_back_to_older_signal(spark):
    assert collect_decisions(
        decide(spark, [5, 15], [signal(0), signal(10, strike=4200)])
    ) == ["ORDER", "NO_SIGNAL"]


def test_daily_trade_limit_is_sixteen(spark):
    decisions = decide(
        spark, [15.5, 16, 16.000001], [signal(0)], trade_times=[-86_400, *range(1, 17)]
    )
    assert collect_decisions(decisions) == ["ORDER", "ORDER", "NO_SIGNAL"]


def test_position_check_uses_latest_list_regardless_of_age(spark):
    position_lists = [
        (-900_000, 200, '[{"positionType":"CLOSED"},{}]'),
        (10, 200, '[{"positionType":"LONG"}]'),
        (10, 200, '[{"positionType":"Closed"}]'),
        (20, 200, "[{"),
        (30, 500, "[{}]"),
    ]
    decisions = decide(
        spark, [0, 10, 20, 30], [signal(0)], position_lists=position_lists
    )
    assert collect_decisions(decisions) == [
        "POSITION_OPEN",
        "ORDER",
        "POSITION_UNKNOWN",
        "ORDER",
    ]


def test_position_lists_are_pruned_to_those_effective_for_poll_batch(
    spark, configure, capsys
):
    day = 86_400
    effective_keys = [(1, -30), (1, 10), (2, -40 * day), (3, -7 * day - 5)]
    excluded_keys = [
        (1, -60),
        (1, -3 * day),
        (1, 99),
        (2, -41 * day),
        (3, -6 * day),
        (9, -2 * day),
    ]
    position_rows = [
        {"account_id": account, "observed_at": at(seconds)}
        for account, seconds in effective_keys + excluded_keys
    ]
    poll_keys = [(1, 0), (1, 20), (2, 5), (3, -7 * day), (4, 0)]
    polls = frame(
        spark,
        "order_polls",
        [
            {"account_id": a, "underlying": "ABC", "polled_at": at(s)}
            for a, s in poll_keys
        ],
    )
    stored_df = materialize(frame(spark, "position_lists", position_rows)).withColumn(
        "payload", F.raise_error("payload was read")
    )

    pruned_df = orders.prune_position_lists(
        stored_df, polls, Period.of(polls, "polled_at")
    )
    assert collect_tuples(pruned_df, "account_id", "observed_at") == [
        (account, at(seconds)) for account, seconds in effective_keys
    ]
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pruned_df.explain()
    assert "GreaterThanOrEqual(observed_at" in capsys.readouterr().out


def test_time_filter_applies_before_signal_selection_and_label_filter_after(spark):
    signals = [
        signal(0, signal_type="Breakout"),
        signal(10, signal_type="Breakout"),
        signal(20),
    ]
    order_settings = OrderSettings(signals_after=time(10), label_pattern="%BREAKOUT%")
    assert collect_decisions(
        decide(spark, [5, 15, 25], signals, ordering=order_settings)
    ) == ["NO_SIGNAL", "ORDER", "NO_SIGNAL"]


def test_order_payload_uses_configured_settings(spark):
    order_settings = OrderSettings(
        quantity=150, target_distance=20, stop_distance=Decimal("2.5"), trail_distance=1
    )
    decisions = decide(spark, [0], [signal(0, "50.123456")], ordering=order_settings)
    payload = orders.order_documents(decisions, order_settings).first().payload
    assert json.loads(payload, parse_float=Decimal) == {
        "clientId": "1",
        "correlationId": "1",
        "transactionType": "BUY",
        "exchangeSegment": "NSE_FNO",
        "productType": "INTRADAY",
        "orderType": "MARKET",
        "securityId": "77",
        "quantity": 150,
        "targetPrice": Decimal("70.123456"),
        "stopLossPrice": Decimal("47.623456"),
        "trailingJump": 1,
    }
