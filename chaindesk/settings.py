"""Trading parameters and their default values."""

from dataclasses import dataclass, fields
from datetime import time, timedelta
from decimal import Decimal
from typing import ClassVar, Literal

LOOKBACK = timedelta(minutes=10)
POLL_INTERVAL = timedelta(seconds=30)


def _require_non_negative(settings: object) -> None:
    for field in fields(settings):
        value = getattr(settings, field.name)
        if isinstance(value, float):
            raise TypeError(
                f"{field.name} must be an int or a Decimal: a float cannot sit exactly on a threshold"
            )
        if isinstance(value, int | Decimal | timedelta) and value < type(value)(0):
            raise ValueError(f"{field.name} must not be negative, got {value}")


@dataclass(frozen=True)
class MarketHours:
    """Weekday trading hours and the entry cutoff, at or after which no new orders are placed."""

    opens: time = time(9, 15)
    closes: time = time(15, 30)
    entry_cutoff: time = time(14, 30)


@dataclass(frozen=True)
class Momentum:
    """Thresholds for the momentum strategy. Percent changes are relative to the contract's previous quote.

    ``on_conflict`` applies when the call and put at a strike qualify at the same time: ``drop`` suppresses both,
    and ``strongest`` prioritizes the higher score.
    """

    name: ClassVar[str] = "momentum"

    min_price_pct: Decimal = Decimal("0.8")
    min_oi_pct: Decimal = Decimal("0.5")
    min_volume: int = 500
    min_delta: Decimal = Decimal("0.25")
    burst_price_pct: Decimal = Decimal("1.2")
    burst_volume_pct: Decimal = Decimal("5")
    lookback: timedelta = LOOKBACK
    on_conflict: Literal["drop", "strongest"] = "drop"

    def __post_init__(self) -> None:
        _require_non_negative(self)
        if self.on_conflict not in ("drop", "strongest"):
            raise ValueError(
                f"on_conflict must be 'drop' or 'strongest', got {self.on_conflict!r}"
            )


@dataclass(frozen=True)
class Breakout:
    """Thresholds for the support and resistance breakout strategy."""

    name: ClassVar[str] = "breakout"

    min_price_pct: Decimal = Decimal("2.0")
    min_oi_pct: Decimal = Decimal("1.0")
    min_volume: int = 1000
    min_delta: Decimal = Decimal("0.35")
    min_mean_pct: Decimal = Decimal("2.0")
    continuation_factor: Decimal = Decimal("1.5")
    continuation_iv_pct: Decimal = Decimal("1.0")
    reversal_price_pct: Decimal = Decimal("1.0")
    reversal_oi_pct: Decimal = Decimal("0.5")
    lookback: timedelta = LOOKBACK

    def __post_init__(self) -> None:
        _require_non_negative(self)


Strategy = Momentum | Breakout


@dataclass(frozen=True)
class Barriers:
    """Backtest stop and target distances in price points, and the decimal scale for rounding the entry price."""

    stop: Decimal | int = 5
    target: Decimal | int = 5
    entry_scale: int = 2

    def __post_init__(self) -> None:
        _require_non_negative(self)


# Barrier presets for backtests.
PRESETS = {
    "label": Barriers(stop=5, target=5, entry_scale=2),
    "wide": Barriers(stop=1, target=50, entry_scale=0),
    "tight": Barriers(stop=2, target=2, entry_scale=0),
}


@dataclass(frozen=True)
class TradingBand:
    """The strike offsets and inclusive price range eligible for trading."""

    offsets: tuple[int, ...] = (-150, -100, -50, 0, 50, 100, 150)
    min_price: Decimal | int = 30
    max_price: Decimal | int = 70


@dataclass(frozen=True)
class OrderSettings:
    """Signal eligibility rules and bracket order parameters. Distances are in price points.

    Two screens are disabled by default. ``signals_after`` skips signals up to that time of day. ``label_pattern``
    allows an order only if the selected signal's label matches the pattern (case-insensitive SQL LIKE).
    """

    band: TradingBand = TradingBand()
    max_signal_age: timedelta = timedelta(seconds=60)
    max_prior_trades: int = 15
    quantity: int = 75
    target_distance: Decimal | int = 100
    stop_distance: Decimal | int = 0
    trail_distance: Decimal | int = 0
    signals_after: time | None = None
    label_pattern: str | None = None

    def __post_init__(self) -> None:
        _require_non_negative(self)


@dataclass(frozen=True)
class DeskSettings:
    """Configuration for the full pipeline, from feed responses to order decisions.

    Two screens are disabled by default. With ``one_snapshot_a_minute``, only a chain's first snapshot per calendar
    minute produces quotes; the rest are still stored and count as polls. With ``full_window_rows``, the strategy runs
    only at ticks whose lookback window has exactly that many quotes at its lowest strike.
    """

    hours: MarketHours = MarketHours()
    strategy: Strategy = Momentum()
    ordering: OrderSettings = OrderSettings()
    one_snapshot_a_minute: bool = False
    full_window_rows: int | None = None
