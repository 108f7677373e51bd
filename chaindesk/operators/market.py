"""Option market price, open interest and liquidity metrics. All operators expect complete quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import MINUTE, period_start, trade_date
from chaindesk.functions.columns import all_positive, all_not_null
from chaindesk.functions.contracts import CALL, PUT, has_valid_bid_ask, strike_offset
from chaindesk.operators.ordered import (
    collapse_runs,
    max_agg,
    min_agg,
    total,
    with_trailing_aggregates,
)
from chaindesk.operators.quotes import get_latest_quotes, get_tick_quotes
from chaindesk.operators.state import chain_state, support_resistance
from chaindesk.schemas import (
    CHAIN_KEYS,
    CONTRACT_KEYS,
    QUOTE_BOARD_SCHEMA,
    QUOTE_ORDER,
    TICK_KEYS,
    TOTAL_POINTS_TYPE,
)
from chaindesk.settings import LOOKBACK, OrderSettings
from chaindesk.sources.scratch import materialize


def contract_bars(quotes: DataFrame, bar_duration: timedelta = 5 * MINUTE) -> DataFrame:
    """Build OHLC bars per contract, with closing open interest and volume traded since the day's previous bar."""
    bars = (
        get_tick_quotes(quotes, "last_price", "oi", "volume")
        .filter(all_positive("last_price"))
        .groupBy(
            *CONTRACT_KEYS, period_start("tick_at", bar_duration).alias("bar_start")
        )
        .agg(
            F.min_by("last_price", "tick_at").alias("open_price"),
            F.max("last_price").alias("high_price"),
            F.min("last_price").alias("low_price"),
            F.max_by("last_price", "tick_at").alias("close_price"),
            F.count("*").alias("quotes"),
            F.max_by("oi", "tick_at").alias("oi"),
            F.max_by("volume", "tick_at").alias("volume"),
        )
    )
    daily_window = Window.partitionBy(
        *CONTRACT_KEYS, F.col("bar_start").cast("date")
    ).orderBy("bar_start")
    return bars.withColumn(
        "volume_change", F.try_subtract("volume", F.lag("volume").over(daily_window))
    )


def spot_bars(quotes: DataFrame) -> DataFrame:
    """Build one-minute spot bars per underlying from all quotes with an underlying, a timestamp and a positive spot."""
    spot_print = F.struct(*QUOTE_ORDER, "spot")
    single_quote_bars = quotes.filter(
        all_not_null("underlying", "created_at") & all_positive("spot")
    ).select(
        "underlying",
        period_start("created_at", MINUTE).alias("minute_start"),
        spot_print.alias("opening"),
        F.col("spot").alias("high_spot"),
        F.col("spot").alias("low_spot"),
        spot_print.alias("closing"),
        F.lit(1).alias("quotes"),
    )
    return merge_spot_bars(single_quote_bars)


def merge_spot_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars for the same underlying and minute that were built from different quotes."""
    agg_funcs = {
        "opening": F.min,
        "high_spot": F.max,
        "low_spot": F.min,
        "closing": F.max,
        "quotes": F.sum,
    }
    return bars.groupBy("underlying", "minute_start").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )


def update_quote_board(board: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return an updated board row for each contract in ``quotes``, holding its two most recent quotes to date."""
    quote_cols = (*CONTRACT_KEYS, *QUOTE_ORDER, "last_price", "oi", "volume")
    new_quotes = get_latest_quotes(quotes.select(*quote_cols))
    unpivot_sql = """stack(2,
        created_at, quote_id, last_price, oi, volume, prev_created_at, prev_quote_id, prev_last_price, NULL, NULL
    ) AS (created_at, quote_id, last_price, oi, volume)"""
    existing_quotes = board.join(
        new_quotes, list(CONTRACT_KEYS), "left_semi"
    ).selectExpr(*CONTRACT_KEYS, unpivot_sql)
    recency_window = Window.partitionBy(*CONTRACT_KEYS).orderBy(
        *map(F.desc, QUOTE_ORDER)
    )
    prev_cols = {
        f"prev_{name}": F.lead(name).over(recency_window)
        for name in (*QUOTE_ORDER, "last_price")
    }
    return (
        new_quotes.unionByName(existing_quotes.filter(all_not_null("quote_id")))
        .withColumns({**prev_cols, "age": F.row_number().over(recency_window)})
        .filter("age = 1")
        .selectExpr(*QUOTE_BOARD_SCHEMA)
    )


def side_total(side: str, measure: str) -> Column:
    """Return an aggregate that sums a measure's positive values for one side, or yields null on overflow."""
    return F.expr(f"try_sum(if(side = '{side}' AND {measure} > 0, {measure}, 0))")


def put_call_ratio(quotes: DataFrame, smoothing: timedelta = LOOKBACK) -> DataFrame:
    """Compute open interest and volume by side, put/call ratios and the trailing mean OI ratio per chain and tick."""
    measures = ("oi", "volume")
    sides = {"call": CALL, "put": PUT}
    sums = [
        side_total(sides[name], measure).alias(f"{name}_{measure}")
        for measure in measures
        for name in sides
    ]
    ratios = {
        f"{measure}_ratio": F.try_divide(f"put_{measure}", f"call_{measure}")
        for measure in measures
    }
    ticks = (
        get_tick_quotes(quotes, *measures)
        .groupBy(*TICK_KEYS)
        .agg(*sums)
        .withColumns(ratios)
    )

    ratio_aggs = {
        "ratio_sum": total("oi_ratio"),
        "ratio_count": total(F.isnotnull("oi_ratio").cast("int")),
    }
    trailing_totals = with_trailing_aggregates(
        ticks, CHAIN_KEYS, "tick_at", smoothing, ratio_aggs
    )
    return trailing_totals.withColumn(
        "smooth_oi_ratio", F.try_divide("ratio_sum", "ratio_count")
    ).drop(*ratio_aggs)


def max_pain(quotes: DataFrame) -> DataFrame:
    """Find the strike that minimizes the payout to option holders at expiry, per chain and tick.

    Raising the settlement price increases the payout on calls below it and reduces it on puts above it. The total
    therefore falls until the cumulative open interest of both sides reaches the total put open interest, so no
    self-join on strikes is needed.
    """
    cumulative_window = Window.partitionBy(*TICK_KEYS).orderBy("strike")
    tick_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reached_minimum = F.sum("oi").over(cumulative_window) >= F.sum(
        F.expr(f"if(side = '{PUT}', oi, 0)")
    ).over(tick_window)
    intrinsic_value_sql = (
        f"greatest(if(side = '{CALL}', pain_strike - strike, strike - pain_strike), 0)"
    )
    return (
        get_tick_quotes(quotes, "oi")
        .filter(all_positive("oi"))
        .withColumn("oi", F.col("oi").cast("decimal(19,0)"))
        .withColumns(
            {
                "past_minimum": reached_minimum,
                "strike_no": F.dense_rank().over(cumulative_window),
            }
        )
        .withColumn(
            "pain_strike",
            F.min(F.expr("if(past_minimum, strike, NULL)")).over(tick_window),
        )
        .groupBy(*TICK_KEYS, "pain_strike")
        .agg(
            F.expr(f"CAST(sum(oi * {intrinsic_value_sql}) AS decimal(38,2)) AS payout"),
            F.expr("bigint(max(strike_no)) AS strikes"),
        )
    )


def oi_buildup(quotes: DataFrame) -> DataFrame:
    """Classify each contract's close-to-close price and open interest changes, and rank by absolute OI change."""
    closes = get_latest_quotes(
        quotes.withColumn("trade_date", trade_date("created_at")),
        1,
        (*CONTRACT_KEYS, "trade_date"),
    )
    pattern_sql = """CASE
        WHEN price_change IS NULL OR oi_change IS NULL THEN 'UNKNOWN'
        WHEN price_change = 0 OR oi_change = 0 THEN 'FLAT'
        WHEN oi_change > 0 THEN if(price_change > 0, 'LONG_BUILDUP', 'SHORT_BUILDUP')
        ELSE if(price_change > 0, 'SHORT_COVERING', 'LONG_UNWINDING')
    END"""
    abs_oi_change = F.abs(F.col("oi_change").cast("decimal(19,0)"))
    rank_window = Window.partitionBy(*CHAIN_KEYS, "trade_date").orderBy(
        abs_oi_change.desc_nulls_last(), "strike", "side"
    )
    change_exprs = (
        "last_price - previous_close_price AS price_change",
        "try_subtract(oi, previous_oi) AS oi_change",
    )
    return closes.selectExpr(*CONTRACT_KEYS, "trade_date", *change_exprs).withColumns(
        {"pattern": F.expr(pattern_sql), "mover_rank": F.row_number().over(rank_window)}
    )


def greek_exposure(quotes: DataFrame) -> DataFrame:
    """Sum the greeks of each contract's latest quote, weighted by open interest, per underlying and minute."""
    minute_quotes = quotes.withColumn(
        "minute_start", period_start("created_at", MINUTE)
    )
    greeks = {
        "delta_exposure": "delta",
        "theta_exposure": "theta",
        "vega_exposure": "vega",
        "net_gamma": f"if(side = '{CALL}', gamma, -gamma)",
    }
    weighted_sums = (
        F.expr(
            f"CAST(sum(CAST(oi AS decimal(19,0)) * coalesce({greek}, 0)) AS {TOTAL_POINTS_TYPE}) AS {name}"
        )
        for name, greek in greeks.items()
    )
    return (
        get_latest_quotes(minute_quotes, 1, ("minute_start", *CONTRACT_KEYS))
        .filter(all_positive("oi"))
        .groupBy("underlying", "minute_start")
        .agg(F.count("*").alias("contracts"), *weighted_sums)
    )


def level_breaches(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return one row per intraday run of support or resistance at one strike, with the spot's first breach time."""
    spots = (
        quotes.filter(all_positive("spot"))
        .groupBy(*CHAIN_KEYS, F.col("created_at").alias("tick_at"))
        .agg(F.max_by("spot", "quote_id").alias("spot"))
    )
    unpivot_sql = """stack(2, 'support', support, spot < support, 'resistance', resistance, spot > resistance)
        AS (kind, level, breached)"""
    levels = materialize(
        support_resistance(chain_state(quotes, lookback))
        .join(spots, list(TICK_KEYS), "left")
        .selectExpr(*TICK_KEYS, "date(tick_at) AS trade_date", unpivot_sql)
        .filter(all_not_null("level"))
    )
    run_aggs = {
        "started_at": min_agg("tick_at"),
        "ended_at": max_agg("tick_at"),
        "level_strike": min_agg("level"),
        "breached_at": min_agg(F.when(F.col("breached"), F.col("tick_at"))),
    }
    runs = collapse_runs(
        levels,
        (*CHAIN_KEYS, "trade_date", "kind"),
        ["tick_at"],
        run_aggs,
        starts_with="level",
    )
    return runs.selectExpr(
        *CHAIN_KEYS,
        "kind",
        "started_at",
        "ended_at",
        "level_strike",
        "times AS ticks",
        "breached_at",
    )


def liquidity_by_offset(
    quotes: DataFrame, quantity: int = OrderSettings.quantity
) -> DataFrame:
    """Summarize spreads and depth by strike offset from the spot. A book is deep if its best ask covers ``quantity``.

    The exact median is computed from counts per distinct spread. The tick size keeps that cardinality low.
    """
    group_keys = ("underlying", "side", "strike_offset")
    spread_counts = (
        quotes.filter(all_positive("spot") & has_valid_bid_ask())
        .withColumn("strike_offset", strike_offset().cast("bigint"))
        .withColumn("spread", F.expr("top_ask_price - top_bid_price"))
        .groupBy(*group_keys, "spread")
        .agg(
            F.count("*").alias("n"),
            F.expr(
                "sum(200 * double(spread) / (double(top_ask_price) + double(top_bid_price))) AS spread_pcts"
            ),
            F.count_if(F.col("top_ask_quantity") >= quantity).alias("deep"),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("spread")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median, upper_median = (
        f"min(spread) FILTER (WHERE 2 * so_far {op} overall)" for op in (">=", ">")
    )
    return (
        spread_counts.withColumns(
            {
                "so_far": F.sum("n").over(cumulative_window),
                "overall": F.sum("n").over(group_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) AS quotes"),
            F.expr(f"double({lower_median} + {upper_median}) / 2 AS median_spread"),
            F.expr("sum(spread_pcts) / sum(n) AS mean_spread_pct"),
            F.expr("sum(deep) / sum(n) AS deep_share"),
        )
    )
