"""Naive reference implementations of the strategies, evaluated after every tick or snapshot using exact fractions."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from fractions import Fraction

from chaindesk.settings import Breakout, Momentum, Strategy


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def reference_emissions(
    quotes: list[dict], step_column: str, strategy: Strategy
) -> dict[object, object]:
    """Map each signalled quote's ID to the ``step_column`` value after which its signal is emitted."""
    select_quotes = (
        _select_breakout_quotes
        if isinstance(strategy, Breakout)
        else _select_momentum_quotes
    )
    emitted = {}
    for chain in group_rows(quotes, "underlying", "expiry").values():
        history = []
        for (step,), batch in sorted(group_rows(chain, step_column).items()):
            history += batch
            for quote in select_quotes(
                _get_latest_with_changes(history, strategy.lookback),
                lambda q: q["quote_id"] not in emitted,
                strategy,
            ):
                emitted[quote["quote_id"]] = step
    return emitted


def _get_latest_with_changes(quotes: list[dict], lookback: timedelta) -> list[dict]:
    max_created_at = max(quote["created_at"] for quote in quotes)
    recent = [
        quote for quote in quotes if max_created_at - quote["created_at"] <= lookback
    ]
    recent.sort(key=lambda quote: (quote["created_at"], quote["quote_id"]))
    pairs = (
        [{}, *contract_quotes][-2:]
        for contract_quotes in group_rows(recent, "strike", "side").values()
    )
    measures = {"p": "last_price", "o": "oi", "v": "volume", "i": "iv"}
    return [
        current
        | {
            alias: _pct_change(current[measure], previous.get(measure))
            for alias, measure in measures.items()
        }
        for previous, current in pairs
    ]


def _pct_change(current, previous) -> Fraction | None:
    if not previous:
        return Fraction(0)
    return (
        None
        if current is None
        else Fraction(current - previous) * 100 / Fraction(previous)
    )


def _exceeds_thresholds(quote: dict, **thresholds) -> bool:
    return all(
        quote[name] is not None and quote[name] > threshold
        for name, threshold in thresholds.items()
    )


def _is_liquid(quote: dict, min_volume, min_delta=None) -> bool:
    if quote["volume"] is None or quote["volume"] < min_volume:
        return False
    effective_delta = quote["delta"] and (
        quote["delta"] if quote["side"] == "ce" else abs(quote["delta"])
    )
    return min_delta is None or _exceeds_thresholds({"d": effective_delta}, d=min_delta)


def _select_momentum_quotes(
    latest: list[dict], is_new: Callable[[dict], bool], s: Momentum
) -> list[dict]:
    def ranking_key(quote: dict) -> tuple:
        changes = [quote[name] for name in "pov"]
        score = (
            -1
            if None in changes
            else sum(
                weight * abs(change)
                for weight, change in zip((5, 3, 2), changes, strict=True)
            )
        )
        return score, quote["side"] == "ce"

    candidates = [
        quote
        for quote in filter(is_new, latest)
        if _exceeds_thresholds(quote, p=s.burst_price_pct, v=s.burst_volume_pct)
        or (
            _exceeds_thresholds(quote, p=s.min_price_pct, o=s.min_oi_pct)
            and _is_liquid(quote, s.min_volume, s.min_delta)
        )
    ]
    candidate_groups = group_rows(candidates, "strike", "created_at").values()
    return [
        max(group, key=ranking_key)
        for group in candidate_groups
        if len(group) == 1 or s.on_conflict == "strongest"
    ]


def _select_breakout_quotes(
    latest: list[dict], is_new: Callable[[dict], bool], s: Breakout
) -> list[dict]:
    max_oi_strikes = {
        side: min(
            quotes, key=lambda q: (q["oi"] is None, -(q["oi"] or 0), q["strike"])
        )["strike"]
        for (side,), quotes in group_rows(latest, "side").items()
    }

    def triggers_signal(quote: dict) -> bool:
        at_support_or_resistance = (
            quote["strike"] >= max_oi_strikes["ce"]
            if quote["side"] == "ce"
            else quote["strike"] <= max_oi_strikes["pe"]
        )
        factor = s.continuation_factor
        changes = [quote[name] for name in "pov"]
        is_continuation = _is_liquid(
            quote, factor * s.min_volume
        ) and _exceeds_thresholds(
            quote,
            p=factor * s.min_price_pct,
            o=factor * s.min_oi_pct,
            i=s.continuation_iv_pct,
        )
        is_breakout = (
            _exceeds_thresholds(quote, p=s.min_price_pct, o=s.min_oi_pct)
            and _is_liquid(quote, s.min_volume, s.min_delta)
            and None not in changes
            and sum(changes) / 3 > s.min_mean_pct
        )
        return is_continuation or (
            at_support_or_resistance
            and (
                is_breakout
                or _exceeds_thresholds(
                    quote, p=s.reversal_price_pct, o=s.reversal_oi_pct
                )
            )
        )

    return [quote for quote in latest if is_new(quote) and triggers_signal(quote)]
