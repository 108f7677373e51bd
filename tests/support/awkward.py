"""Generators for a small synthetic trading dataset with frequent edge cases.

Timestamps cluster around hour boundaries, midnight, the cutoffs and a daylight-saving gap. Values come from short
lists to produce ties, zero and negative base values, and changes exactly on a threshold. The data includes
duplicates, late-arriving rows and nulls.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support.rows import make_payload

SAMPLE_CHAINS = [
    ("ABC", date(2025, 3, 13)),
    ("ABC", date(2025, 3, 27)),
    ("ABC", date(2025, 3, 6)),
    ("xyz", date(2025, 3, 13)),
]
STRIKES = ["4050", "4100", "4112.5", "4150", "4200", "4250"]
ACCOUNTS = [7, 7, 8, -9]

_START_TIMES = [
    datetime(2025, 3, 6, 9, 13),
    datetime(2025, 3, 6, 11, 52),
    datetime(2025, 3, 7, 14, 24),
    datetime(2025, 3, 7, 15, 26),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 10, 9, 55),
    datetime(2025, 3, 10, 23, 55),
]
_TICK_GAP_SECONDS = [30] * 12 + [
    0.000001,
    1.5,
    29.999,
    60,
    60,
    60.000001,
    270,
    570,
    600,
    600.000001,
]
_PRICES = [
    50,
    50,
    50.4,
    50.6,
    51,
    51.5,
    52,
    52.5,
    55,
    45,
    49.005,
    30,
    70,
    0,
    -2,
    0.0001,
    150,
]
_SIZES = [1000, 1000, 1005, 1010, 1020, 1050, 1500, 1600, 3000, 499, 500, 0, -1]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"data":{"oc":',
    '{"data":{"oc":[]}}',
    '{"data":{"oc":{}}} x',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    quotes = generate_edge_case_quotes(rng)
    signals = _simulate_arrival(
        rng,
        "signal_id",
        [_random_signal(rng, quote) for quote in quotes if rng.random() < 0.15],
    )
    timed_signals = [signal for signal in signals if signal["created_at"]]
    return {
        "option_quotes": quotes,
        "stored_signals": signals,
        "chain_snapshots": generate_edge_case_snapshots(rng),
        "chain_fetches": _simulate_arrival(
            rng, "fetch_id", [_random_fetch(rng, row) for row in _random_snapshots(rng)]
        ),
        "instruments": _random_instruments(rng),
        "expiry_lists": _simulate_arrival(
            rng,
            "list_id",
            [_random_expiry_list(rng, *tick) for tick in _random_ticks(rng)[::6]],
        ),
        "order_polls": _simulate_arrival(
            rng, "poll_id", [_random_poll(rng, signal) for signal in timed_signals]
        ),
        "position_lists": _simulate_arrival(
            rng,
            "observation_id",
            [_random_position_list(rng, signal) for signal in timed_signals[::2]],
        ),
        "journal_entries": _simulate_arrival(
            rng,
            "entry_id",
            [e for signal in timed_signals for e in _entries(rng, signal)],
        ),
        "order_sends": _simulate_arrival(
            rng,
            "send_id",
            [_random_order_send(rng, signal) for signal in timed_signals[::3]],
        ),
    }


def generate_edge_case_quotes(rng: Random) -> list[dict]:
    quotes = [
        {
            "underlying": underlying,
            "expiry": expiry,
            "created_at": timestamp,
            "strike": strike,
        }
        | {"side": rng.choice([side] * 20 + [side.upper(), side.title(), f"{side} "])}
        | {"spot": rng.choice([4100, 4125, 4149.99, 4150, 4210, 0])}
        | _random_measures(rng)
        for timestamp, (underlying, expiry) in _random_ticks(rng)
        for strike in STRIKES
        for side in ("ce", "pe")
        if rng.random() < 0.75
    ]
    return _simulate_arrival(rng, "quote_id", quotes, max_delay=80)


def generate_edge_case_snapshots(rng: Random) -> list[dict]:
    snapshots = [
        row | {"is_processed": rng.choice([None, None, 0, 0, 1, 2])}
        for row in _random_snapshots(rng)
    ]
    return _simulate_arrival(rng, "snapshot_id", snapshots, late_share=0.3)


def _random_ticks(rng: Random) -> list[tuple[datetime, tuple[str, date]]]:
    ticks = []
    for chain in SAMPLE_CHAINS:
        for timestamp in _START_TIMES:
            for _ in range(12):
                ticks.append((timestamp, chain))
                timestamp += timedelta(seconds=rng.choice([0, 0, *_TICK_GAP_SECONDS]))
    return sorted(ticks)


def _simulate_arrival(
    rng: Random,
    id_column: str,
    rows: list[dict],
    max_delay: int = 15,
    late_share: float = 0.05,
) -> list:
    """Inject duplicates, late arrivals and nulls, then assign IDs in arrival order."""
    with_duplicates = [
        row for row in rows for _ in range(rng.choice([1] * 15 + [2, 3]))
    ]
    delays = [
        rng.randint(1, max_delay) if rng.random() < late_share else 0
        for _ in with_duplicates
    ]
    arrival_order = sorted(
        range(len(with_duplicates)), key=lambda row_index: row_index + delays[row_index]
    )
    return [
        {
            name: None if rng.random() < 0.015 else value
            for name, value in with_duplicates[row_index].items()
        }
        | {id_column: 3 * arrival_index - 50}
        for arrival_index, row_index in enumerate(arrival_order)
    ]


def _random_measures(rng: Random) -> dict:
    price = rng.choice(_PRICES)
    return {
        "last_price": price,
        "iv": rng.choice([10, 10, 10.1, 10.2, 12.5, 15, 1, 0]),
        "delta": rng.choice([0.25, 0.35, 0.4, 0.5, 0.1, -0.25, -0.4, -0.1]),
        "top_bid_price": round(price - rng.choice([0, 0.05, 0.5, -1]), 4),
        "top_ask_price": round(price + rng.choice([0, 0.05, 0.1]), 4),
        "top_ask_quantity": rng.choice([74, 75, 150]),
        "previous_close_price": rng.choice(_PRICES),
        **{name: rng.choice(_SIZES) for name in ("oi", "volume", "previous_oi")},
        **{name: round(rng.uniform(-9, 9), 8) for name in ("theta", "gamma", "vega")},
    }


def _add_random_delay(
    rng: Random, timestamp: datetime, delay_seconds: list[float]
) -> datetime:
    return timestamp + timedelta(seconds=rng.choice(delay_seconds))


def _random_signal(rng: Random, quote: dict) -> dict:
    return quote | {
        "quote_id": rng.choice(
            [quote["quote_id"]] * 9 + [quote["quote_id"] + 1, quote["quote_id"] + 3]
        ),
        "last_price": rng.choice([quote["last_price"]] * 5 + [50.5]),
        "signal_type": rng.choice(
            ["BUY_CE", "buy_ce", "BUY_PE_STRONG", "Breakout_CE", "BUY_CE "]
        ),
        "score": rng.choice([None, 1, 1, 2, 2.5, 7]),
        "strike_offset": rng.choice([0, 50, -50, 150, -150, 200, 12]),
        "emitted_at": quote["created_at"]
        and _add_random_delay(rng, quote["created_at"], [0, 0, 1, 30, 60, 61, -5]),
    }


def _random_snapshots(rng: Random) -> list[dict]:
    def random_leg() -> dict | None:
        measures = _random_measures(rng)
        fields = {
            "implied_volatility": measures["iv"],
            "greeks": rng.choice([measures] * 9 + ["n/a"]),
        }
        malformed_field = {
            rng.choice(["oi", "last_price"]): rng.choice(
                ["51", 1010.5, True, [], "1,010", 10**20]
            )
        }
        return rng.choice(
            [measures | fields] * 8 + [measures | fields | malformed_field, None]
        )

    def random_payload() -> str | None:
        strikes = {
            strike: {"ce": random_leg(), "pe": random_leg()}
            for strike in ("4150.000000", "4100", "4150", "K1", "4200")
        }
        sampled_strikes = {
            strike: legs
            for strike, legs in strikes.items()
            if rng.random() < (0.2 if strike == "4150" else 0.85)
        }
        return (
            make_payload(sampled_strikes)
            if rng.random() < 0.93
            else rng.choice(_MALFORMED_PAYLOADS)
        )

    snapshots, payloads = [], {}
    for timestamp, chain in _random_ticks(rng):
        if chain not in payloads or rng.random() < 0.75:
            payloads[chain] = random_payload()
        snapshots.append(
            {
                "underlying": chain[0],
                "expiry": chain[1],
                "fetched_at": timestamp,
                "payload": payloads[chain],
            }
        )
    return snapshots


def _random_fetch(rng: Random, snapshot: dict) -> dict:
    expiry = str(snapshot["expiry"])
    return snapshot | {
        "account_id": rng.choice(ACCOUNTS),
        "expiry_text": rng.choice(
            [expiry] * 30 + [f" {expiry} ", "2025-02-30", "2025-3-6", f"{expiry}T00"]
        ),
        "http_status": rng.choice([200] * 20 + [299, 300, 199]),
    }


def _random_instruments(rng: Random) -> list[dict]:
    names = [
        f"{underlying} {expiry:%d} MAR {int(float(strike))} {option_type}"
        for underlying, expiry in SAMPLE_CHAINS
        for strike in STRIKES
        for option_type in ("CALL", "PUT")
    ]
    return [
        {
            "security_id": rng.choice([None, "10", "9", "007", "55"]),
            "display_name": rng.choice(
                [name, name, name.lower(), f"{name}  ", f" {name}", f"{name}\xa0", None]
            ),
            "recorded_at": rng.choice([None, *_START_TIMES[::3]]),
        }
        for name in names * 3
    ]


def _random_expiry_list(
    rng: Random, fetched_at: datetime, chain: tuple[str, date]
) -> dict:
    dates = rng.choices(
        ["2025-03-06", "2025-03-13", "2025-03-27"] * 5 + ["2025-02-30", None, 20250306],
        k=2,
    )
    payload = rng.choice(
        [json.dumps({"data": dates})] * 12
        + ['{"data":[]}', '{"data":"x"}', *_MALFORMED_PAYLOADS]
    )
    return {"underlying": chain[0], "fetched_at": fetched_at, "payload": payload}


def _random_poll(rng: Random, signal: dict) -> dict:
    polled_at = _add_random_delay(
        rng, signal["created_at"], [0, 0.9, 1, 30, 60, 60.000001, 200]
    )
    return {
        "account_id": rng.choice(ACCOUNTS),
        "underlying": signal["underlying"],
        "polled_at": polled_at,
    }


def _random_position_list(rng: Random, signal: dict) -> dict:
    positions = [
        {
            "clientId": "7",
            "securityId": rng.choice(["10", "10", "9", None, 10]),
            "positionType": rng.choice(
                ["CLOSED", "closed", "Closed", "CLOSED ", "LONG", None]
            ),
            "realizedProfit": rng.choice([1.125, -2.5, 0, "3.25", "n/a", None]),
        }
        for _ in range(rng.randint(0, 3))
    ]
    return {
        "account_id": rng.choice(ACCOUNTS),
        "observed_at": signal["created_at"],
        "http_status": rng.choice([200] * 9 + [500]),
        "payload": rng.choice(
            [json.dumps(positions)] * 30
            + ["[1]", "[null]", "[{}]]", *_MALFORMED_PAYLOADS]
        ),
    }


def _random_response(rng: Random) -> str | None:
    responses = [{"orderId": "1"}] * 4 + [
        {"orderId": None},
        *({"errorCode": code} for code in ("E1", " e1 ", " ", 5)),
    ]
    return rng.choice(
        [json.dumps(rng.choice(responses))] * 6
        + [None, '{"orderId":"1"} x', "zwölf\n\tzeilen"]
    )


def _entries(rng: Random, signal: dict) -> list[dict]:
    order = {"account_id": rng.choice(ACCOUNTS), "signal_id": signal["signal_id"]}
    return [
        order
        | {"route_key": route_key, "payload": _random_response(rng)}
        | {
            "recorded_at": _add_random_delay(
                rng, signal["created_at"], [0, 0, 1, 60, 120, 120.000001, 600, -1]
            )
        }
        for route_key in rng.choices([1, 1, 1, 2, 2, 2, 3, 4], k=rng.randint(0, 4))
    ]


def _random_order_send(rng: Random, signal: dict) -> dict:
    return {
        "account_id": rng.choice(ACCOUNTS),
        "signal_id": signal["signal_id"],
        "sent_at": signal["created_at"],
        "request_payload": rng.choice(['{"quantity":75}', "", "cut \r\n off"]),
        "http_status": rng.choice([200, 200, 201, 400, 503, None]),
        "response_payload": _random_response(rng),
    }
