"""Implied volatility analytics across strikes and expiries. All functions expect complete quotes."""

from datetime import time, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.black_scholes import implied_volatility
from chaindesk.functions.clock import (
    MINUTE,
    time_of_day_lit,
    is_market_open,
    period_index,
    seconds_between,
    trade_date,
)
from chaindesk.functions.columns import all_positive, all_not_null
from chaindesk.functions.contracts import CALL, PUT, is_call
from chaindesk.operators.ordered import SLICE
from chaindesk.operators.quotes import get_tick_quotes
from chaindesk.operators.state import TICK_NO, forward_fill
from chaindesk.schemas import QUOTE_ORDER, TICK_KEYS
from chaindesk.settings import MarketHours
from chaindesk.sources.scratch import materialize

SKEW_DELTA = Decimal("0.25")
TRADING_MINUTES_PER_YEAR = 252 * 375
SECONDS_PER_YEAR = 365 * 24 * 3600


def with_straddles(snapshot_quotes: DataFrame) -> DataFrame:
    """Add a ``straddle`` struct to each call from ``get_tick_quotes`` if both it and its put are validly priced.

    Straddles sort by distance from the call's spot and then by strike, so the minimum per tick is at the money.
    """
    strike_window = Window.partitionBy(*TICK_KEYS).orderBy("strike", "side")
    put = {
        name: F.lead(name).over(strike_window)
        for name in ("strike", "last_price", "iv", "priced")
    }
    straddle = F.struct(
        F.abs(F.col("strike") - F.col("spot")).alias("distance"),
        "strike",
        "spot",
        (F.col("last_price") + put["last_price"]).alias("straddle_price"),
        ((F.col("iv") + put["iv"]).cast("double") / 2).alias("atm_iv"),
    )
    is_valid_pair = (
        is_call() & F.col("priced") & put["priced"] & (put["strike"] == F.col("strike"))
    )
    flagged_quotes = snapshot_quotes.withColumn(
        "priced", all_positive("last_price", "iv", "spot")
    )
    return flagged_quotes.withColumn("straddle", F.when(is_valid_pair, straddle))


def compute_atm_straddle(quotes: DataFrame) -> DataFrame:
    """Compute the at-the-money straddle's price, implied volatility and implied move per chain and tick."""
    straddle_fields = (
        f"nearest.{name}" for name in ("strike", "spot", "straddle_price", "atm_iv")
    )
    return (
        with_straddles(get_tick_quotes(quotes, "last_price", "iv", "spot"))
        .filter("straddle IS NOT NULL")
        .groupBy(*TICK_KEYS)
        .agg(F.min("straddle").alias("nearest"))
        .selectExpr(*TICK_KEYS, *straddle_fields)
        .withColumn(
            "implied_move_pct", F.expr("100 * double(straddle_price) / double(spot)")
        )
    )


def nearest_to_delta(side: str, delta: Decimal = SKEW_DELTA) -> Column:
    """Build an aggregate for the ``strike`` and ``iv`` of the side's quote with absolute delta nearest ``delta``."""
    is_eligible = F.expr(f"side = '{side}' AND iv > 0 AND delta IS NOT NULL")
    return F.min(
        F.when(
            is_eligible,
            F.struct(F.abs(F.abs("delta") - delta).alias("distance"), "strike", "iv"),
        )
    )


def compute_iv_skew(quotes: DataFrame, delta: Decimal = SKEW_DELTA) -> DataFrame:
    """Compute put IV minus call IV per chain and tick, using the quotes with absolute delta nearest ``delta``."""
    leg_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("call", "put")
        for name in ("strike", "iv")
    ]
    return (
        get_tick_quotes(quotes, "iv", "delta")
        .groupBy(*TICK_KEYS)
        .agg(
            nearest_to_delta(CALL, delta).alias("call"),
            nearest_to_delta(PUT, delta).alias("put"),
        )
        .filter(all_not_null("call", "put"))
        .selectExpr(*TICK_KEYS, *leg_exprs, "put.iv - call.iv AS skew")
    )


def iv_term_spread(straddles: DataFrame, max_age: timedelta = MINUTE) -> DataFrame:
    """Compare each straddle's IV with that of the next expiry quoted within the last ``max_age``."""
    observations = materialize(
        straddles.selectExpr("underlying", "expiry", "tick_at AS quoted_at", "atm_iv")
    )
    term_structure = forward_fill(
        observations, ["underlying"], ["expiry"], ["quoted_at"], max_age
    )
    expiry_window = Window.partitionBy(SLICE, "underlying", TICK_NO).orderBy("expiry")
    far_columns = {
        "far_expiry": "expiry",
        "far_tick_at": "quoted_at",
        "far_iv": "atm_iv",
    }
    return (
        term_structure.withColumns(
            {
                name: F.lead(source).over(expiry_window)
                for name, source in far_columns.items()
            }
        )
        .filter("quoted_at = tick_at AND far_expiry IS NOT NULL")
        .selectExpr(
            *TICK_KEYS, "atm_iv AS near_iv", *far_columns, "far_iv / atm_iv AS iv_ratio"
        )
    )


def fit_iv_smile(quotes: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit a least-squares quadratic of IV against log-moneyness to out-of-the-money quotes, per chain and tick.

    The fit uses basis polynomials that are orthogonal on the tick's points: 1, ``u`` and ``w``. Each coefficient can
    then be computed independently, which avoids solving an ill-conditioned system.
    """
    tick_window = Window.partitionBy(*TICK_KEYS)

    def mean(expression: str) -> Column:
        return F.avg(F.expr(expression)).over(tick_window)

    def fit_coefficient(polynomial: str) -> Column:
        return F.try_divide(
            mean(f"{polynomial} * (y - level)"), mean(f"{polynomial} * {polynomial}")
        )

    out_of_the_money = F.expr(f"if(side = '{CALL}', strike >= spot, strike < spot)")
    points = (
        get_tick_quotes(quotes, "iv", "spot")
        .filter(all_positive("iv", "strike", "spot") & out_of_the_money)
        .selectExpr(
            *TICK_KEYS,
            "100 * ln(double(strike) / double(spot)) AS x",
            "double(iv) AS y",
        )
        .withColumn("point_no", F.dense_rank().over(tick_window.orderBy("x")))
        .withColumns(
            {
                "points": F.max("point_no").over(tick_window),
                "centre": mean("x"),
                "level": mean("y"),
            }
        )
        .filter(F.col("points") >= min_points)
    )
    fitted = (
        points.withColumn("u", F.expr("x - centre"))
        .withColumns(
            {"spread": mean("u * u"), "lean": mean("u * u * u") / mean("u * u")}
        )
        .withColumn("w", F.expr("u * u - lean * u - spread"))
        .withColumns({"tilt": fit_coefficient("u"), "bend": fit_coefficient("w")})
    )
    return fitted.groupBy(*TICK_KEYS).agg(
        F.expr("count(*) AS quotes"),
        F.expr(
            "max(level - tilt * centre + bend * (centre * centre + lean * centre - spread)) AS atm_level"
        ),
        F.expr("max(tilt - bend * (2 * centre + lean)) AS slope"),
        F.expr("max(bend) AS curvature"),
        F.expr("sqrt(avg(pow(y - level - tilt * u - bend * w, 2))) AS rmse"),
    )


def compare_realized_to_implied(
    quotes: DataFrame, hours: MarketHours = MarketHours(), max_distance: int = 50
) -> DataFrame:
    """Compare the annualised volatility of one-minute spot returns with near-the-money IV, per underlying and date."""
    day_keys = ("underlying", "trade_date")
    near_money_iv = F.expr(
        f"if(iv > 0 AND abs(strike - spot) <= {max_distance}, double(iv), NULL)"
    )
    minute_bars = (
        quotes.filter(all_positive("spot") & is_market_open("created_at", hours))
        .groupBy(
            "underlying",
            trade_date("created_at"),
            period_index("created_at", MINUTE).alias("minute"),
        )
        .agg(
            F.max(F.struct(*QUOTE_ORDER, "spot"))["spot"].cast("double").alias("price"),
            F.sum(near_money_iv).alias("iv_sum"),
            F.count(near_money_iv).alias("iv_count"),
        )
    )
    day_window = Window.partitionBy(*day_keys).orderBy("minute")
    is_consecutive = F.col("minute") - F.lag("minute").over(day_window) == 1
    return (
        minute_bars.withColumn(
            "log_return",
            F.when(
                is_consecutive, F.ln(F.col("price") / F.lag("price").over(day_window))
            ),
        )
        .groupBy(*day_keys)
        .agg(
            F.expr("count(log_return) AS return_count"),
            F.expr(
                f"100 * sqrt({TRADING_MINUTES_PER_YEAR} * avg(log_return * log_return)) AS realized_vol"
            ),
            F.expr("try_divide(sum(iv_sum), sum(iv_count)) AS implied_vol"),
        )
        .filter("return_count > 0")
        .withColumn("vol_ratio", F.try_divide("realized_vol", "implied_vol"))
    )


def solve_implied_volatility(
    quotes: DataFrame,
    expires_at: time = MarketHours.closes,
    min_time_value: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Solve for each unexpired quote's implied volatility from its price, and return it alongside the feed's IV.

    The solved IV is null when the time value is below ``min_time_value``, where it would be dominated by noise.
    """
    seconds_to_expiry = seconds_between(
        "created_at",
        F.col("expiry").cast("timestamp_ntz") + time_of_day_lit(expires_at),
    )
    time_value = F.expr(
        f"last_price - greatest(if(side = '{CALL}', spot - strike, strike - spot), 0)"
    )
    solved_iv = implied_volatility(
        F.when(time_value >= min_time_value, time_value),
        F.col("spot"),
        F.col("strike"),
        F.col("years"),
    )
    return (
        quotes.filter(all_positive("last_price", "strike", "spot"))
        .withColumn("years", seconds_to_expiry.cast("double") / SECONDS_PER_YEAR)
        .filter("years > 0")
        .select(
            "quote_id",
            "years",
            solved_iv.alias("solved_iv"),
            F.col("iv").alias("feed_iv"),
        )
    )
