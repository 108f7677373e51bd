"""Derive order decisions from polls.

Each poll is evaluated as of its own timestamp against recorded signals, trades and position lists, which prevents
look-ahead bias. Decisions do not feed back into those records, and this module makes no broker calls.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import (
    DAY,
    is_before,
    format_log_time,
    timestamp_ntz_lit,
    signal_age,
    trade_date,
)
from chaindesk.functions.columns import null_as_false, all_not_null
from chaindesk.functions.contracts import in_tradable_band
from chaindesk.operators.asof import asof_join
from chaindesk.operators.instruments import resolve_instruments
from chaindesk.operators.journal import accepted_trades
from chaindesk.operators.ordered import count_agg, running
from chaindesk.operators.positions import OPEN, UNREADABLE, classify_position_lists
from chaindesk.operators.screens import created_after, label_matches
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.schemas import ORDER_PRICE_TYPE, to_ddl
from chaindesk.settings import MarketHours, OrderSettings
from chaindesk.sources.scratch import materialize
from chaindesk.sources.tables import Period

INCOMPLETE = "INCOMPLETE"
PAST_CUTOFF = "PAST_CUTOFF"
NO_SIGNAL = "NO_SIGNAL"
POSITION_OPEN = "POSITION_OPEN"
POSITION_UNKNOWN = "POSITION_UNKNOWN"
ORDER = "ORDER"

# Broker API fields that are the same for every bracket order.
FIXED_ORDER_TERMS = {
    "transactionType": "BUY",
    "exchangeSegment": "NSE_FNO",
    "productType": "INTRADAY",
    "orderType": "MARKET",
}
# Broker field name and data type for each value that varies between orders.
ORDER_FIELDS = {
    "client_id": ("clientId", "string"),
    "correlation_id": ("correlationId", "string"),
    "security_id": ("securityId", "string"),
    "quantity": ("quantity", "int"),
    "target_price": ("targetPrice", ORDER_PRICE_TYPE),
    "stop_loss_price": ("stopLossPrice", ORDER_PRICE_TYPE),
    "trailing_jump": ("trailingJump", ORDER_PRICE_TYPE),
}

# Decision log messages.
DAY_STARTED = "DAY STARTED."
SKIP_MESSAGES = {
    NO_SIGNAL: "No signal.",
    POSITION_OPEN: "Active position exists. No new trade placed.",
}


@dataclass(frozen=True)
class Records:
    """The input tables used to evaluate polls."""

    signals: DataFrame
    instruments: DataFrame
    journal: DataFrame
    position_lists: DataFrame

    def needed_for(self, poll_period: Period, settings: OrderSettings) -> "Records":
        """Filter to the signals and trades visible to polls in the period. The filters are pushed down to the scans."""
        return replace(
            self,
            signals=self.signals.filter(
                poll_period.widened(before=settings.max_signal_age).contains(
                    "created_at"
                )
            ),
            journal=self.journal.filter(
                poll_period.from_start_of_day().contains("recorded_at")
            ),
        )


def prune_position_lists(
    position_lists: DataFrame, polls: DataFrame, poll_period: Period
) -> DataFrame:
    """Filter position lists to a time range covering each poll's latest list, so that older lists are not read.

    ``poll_period`` is the time range of ``polls``. Besides the lists in that range, an account needs only the last one
    before its first poll of each date. The lookup checks the preceding day first and falls back to the full history
    only for accounts with no match. Neither lookup reads the payload column.
    """
    observation_times = position_lists.select("account_id", "observed_at")
    daily_polls = polls.filter(_is_complete_poll()).groupBy(
        "account_id", trade_date("polled_at")
    )
    join_latest_list = partial(
        asof_join,
        keys=["account_id"],
        left_at="polled_at",
        right_at="observed_at",
        into="seen",
    )

    recent_times = observation_times.filter(
        poll_period.widened(before=DAY).contains("observed_at")
    )
    first_polls = materialize(
        join_latest_list(
            daily_polls.agg(F.min("polled_at").alias("polled_at")),
            recent_times,
            within=DAY,
        )
    )
    required_periods = [poll_period, Period.of(first_polls, "seen.observed_at")]
    unmatched_polls = first_polls.filter("seen IS NULL").drop("seen")
    if not unmatched_polls.isEmpty():
        historical_times = observation_times.filter(
            F.col("observed_at") <= timestamp_ntz_lit(poll_period.end)
        ).join(unmatched_polls, "account_id", "left_semi")
        required_periods.append(
            Period.of(
                join_latest_list(unmatched_polls, historical_times), "seen.observed_at"
            )
        )
    return position_lists.filter(
        Period.covering(*required_periods).contains("observed_at")
    )


def _is_complete_poll() -> Column:
    return all_not_null("account_id", "underlying", "polled_at")


def join_fresh_signal(
    polls: DataFrame,
    signals: DataFrame,
    max_age: timedelta,
    into: str,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Join each poll to its underlying's latest signal that is at most ``max_age`` old and was emitted by poll time."""
    emitted = signals.filter(all_not_null("emitted_at"))
    freshness_options = {
        "within": max_age,
        "known_at": F.greatest("created_at", "emitted_at"),
    }
    return asof_join(
        polls,
        emitted,
        ["underlying"],
        "polled_at",
        "created_at",
        into=into,
        ties=tiebreakers,
        **freshness_options,
    )


def pick_signal(
    polls: DataFrame,
    signals: DataFrame,
    instruments: DataFrame,
    settings: OrderSettings = OrderSettings(),
) -> DataFrame:
    """Add ``pick``: the latest fresh in-band signal, with ties broken by highest score, then lowest signal id.

    A signal is selected even if its contract is unlisted or its label does not match the configured pattern. In either
    case its ``security_id`` is null, and there is no fallback to another signal.
    """
    if settings.signals_after is not None:
        signals = signals.filter(created_after(settings.signals_after))
    tradable = resolve_instruments(
        signals.filter(in_tradable_band(settings.band)), instruments
    )
    if settings.label_pattern is not None:
        has_matching_label = label_matches(settings.label_pattern)
        tradable = tradable.withColumn(
            "security_id", F.when(has_matching_label, F.col("security_id"))
        )
    signal_cols = (
        "strike",
        "side",
        "signal_type",
        "score",
        "last_price",
        "symbol",
        "security_id",
    )
    candidates = tradable.select(
        "underlying", "created_at", "emitted_at", "signal_id", *signal_cols
    )
    tiebreakers = [F.isnull("score"), -F.col("score"), F.col("signal_id")]
    return join_fresh_signal(
        polls, candidates, settings.max_signal_age, "pick", tiebreakers
    )


def with_trade_cap_flag(
    polls: DataFrame,
    journal: DataFrame,
    max_prior_trades: int = OrderSettings.max_prior_trades,
) -> DataFrame:
    """Add ``under_cap``: whether the account had at most ``max_prior_trades`` accepted trades earlier that day.

    The flag stays true until a trade exceeds the limit, so the join needs only one timestamp per account and day.
    """
    day_keys = ["account_id", "trade_date"]
    trade_no = F.row_number().over(Window.partitionBy(*day_keys).orderBy("recorded_at"))
    cap_times = (
        accepted_trades(journal)
        .select("account_id", trade_date("recorded_at"), "recorded_at")
        .withColumn("trade_no", trade_no)
        .filter(F.col("trade_no") == max_prior_trades + 1)
        .select(*day_keys, F.col("recorded_at").alias("capped_after"))
    )
    joined = polls.withColumn("trade_date", trade_date("polled_at")).join(
        prepare_for_skew_join(cap_times), day_keys, "left"
    )
    return joined.withColumn(
        "under_cap", ~null_as_false(F.col("polled_at") > F.col("capped_after"))
    ).drop("capped_after")


def with_position_state(polls: DataFrame, position_lists: DataFrame) -> DataFrame:
    """Add ``position_state`` from the account's latest list, regardless of age. It is null before the first list."""
    # The join reads the states twice. Adding a shuffle lets Spark reuse the exchange and parse the lists only once.
    states = (
        classify_position_lists(position_lists).drop("open_positions").hint("rebalance")
    )
    descending_id = F.bitwise_not("observation_id")
    joined = asof_join(
        polls,
        states,
        ["account_id"],
        "polled_at",
        "observed_at",
        into="seen",
        ties=[descending_id],
    )
    return joined.withColumn("position_state", F.col("seen.state")).drop("seen")


def actionable_signals(
    polls: DataFrame,
    signals: DataFrame,
    instruments: DataFrame,
    journal: DataFrame,
    settings: OrderSettings = OrderSettings(),
) -> DataFrame:
    """Return the selected signal, if listed, with its age, symbol and security id for each poll under the daily cap."""
    polls_with_signal = pick_signal(
        polls.filter(_is_complete_poll()), signals, instruments, settings
    )
    signal_cols = (
        "created_at",
        "strike",
        "signal_type",
        "score",
        "last_price",
        "symbol",
        "security_id",
    )
    return (
        with_trade_cap_flag(
            polls_with_signal.filter("pick.security_id IS NOT NULL"),
            journal,
            settings.max_prior_trades,
        )
        .filter("under_cap")
        .select(
            "poll_id",
            "pick.signal_id",
            signal_age("pick.created_at", "polled_at").alias("seconds_ago"),
            *(f"pick.{name}" for name in signal_cols),
        )
    )


def _apply_pre_trade_checks(
    polls: DataFrame, records: Records, settings: OrderSettings, hours: MarketHours
) -> DataFrame:
    # The position check reads its input twice, so run it first, while that input is still a plain scan.
    checked_polls = with_position_state(
        polls.filter(_is_complete_poll()), records.position_lists
    )
    checked_polls = pick_signal(
        checked_polls, records.signals, records.instruments, settings
    )
    checked_polls = with_trade_cap_flag(
        checked_polls, records.journal, settings.max_prior_trades
    )
    return checked_polls.withColumn(
        "before_cutoff", is_before("polled_at", hours.entry_cutoff)
    )


def order_decisions(
    polls: DataFrame,
    records: Records,
    settings: OrderSettings = OrderSettings(),
    hours: MarketHours = MarketHours(),
) -> DataFrame:
    """Return each poll with its ``decision``, any actionable signal and, for ORDER decisions, the order terms."""
    state = F.col("position_state")
    decision = (
        F.when(~F.col("before_cutoff"), PAST_CUTOFF)
        .when(F.expr("pick.security_id IS NULL OR NOT under_cap"), NO_SIGNAL)
        .when(state == OPEN, POSITION_OPEN)
        .when(state == UNREADABLE, POSITION_UNKNOWN)
        .otherwise(ORDER)
    )
    has_signal = ~F.col("decision").isin(PAST_CUTOFF, NO_SIGNAL)
    is_order = F.col("decision") == ORDER
    order_terms = order_intent(F.col("pick.last_price"), settings)
    decisions = (
        _apply_pre_trade_checks(polls, records, settings, hours)
        .withColumn("decision", decision)
        .withColumns(
            {
                "pick": F.when(has_signal, F.col("pick")),
                "terms": F.when(is_order, order_terms),
            }
        )
        .select(
            *polls.columns,
            "decision",
            "pick.signal_id",
            "pick.strike",
            "pick.side",
            "pick.security_id",
            "terms.*",
        )
    )
    incomplete_polls = polls.filter(~_is_complete_poll()).withColumn(
        "decision", F.lit(INCOMPLETE)
    )
    return decisions.unionByName(incomplete_polls, allowMissingColumns=True)


def order_intent(price: Column, settings: OrderSettings = OrderSettings()) -> Column:
    """Build a struct with the quantity, target and stop of a bracket order around a signal's price."""
    return F.struct(
        F.lit(settings.quantity).alias("quantity"),
        (price + settings.target_distance).cast(ORDER_PRICE_TYPE).alias("target_price"),
        (price - settings.stop_distance).cast(ORDER_PRICE_TYPE).alias("stop_price"),
    )


def order_documents(
    decisions: DataFrame, settings: OrderSettings = OrderSettings()
) -> DataFrame:
    """Serialize each ORDER decision to the broker's JSON format as ``payload``."""
    values = {
        "client_id": F.col("account_id"),
        "correlation_id": F.col("signal_id"),
        "security_id": F.col("security_id"),
        "quantity": F.col("quantity"),
        "target_price": F.col("target_price"),
        "stop_loss_price": F.col("stop_price"),
        "trailing_jump": F.lit(settings.trail_distance),
    }
    document = F.struct(
        *(
            values[name].cast(data_type).alias(field)
            for name, (field, data_type) in ORDER_FIELDS.items()
        ),
        *(F.lit(value).alias(field) for field, value in FIXED_ORDER_TERMS.items()),
    )
    orders = decisions.filter(F.col("decision") == ORDER)
    return orders.select("poll_id", "polled_at", F.to_json(document).alias("payload"))


def parse_order_documents(documents: DataFrame) -> DataFrame:
    """Parse each order payload and add its ``ORDER_FIELDS`` as typed columns."""
    parsed = documents.withColumn(
        "order", F.from_json("payload", to_ddl(dict(ORDER_FIELDS.values())))
    )
    fields = (
        F.col("order")[field].alias(name) for name, (field, _) in ORDER_FIELDS.items()
    )
    return parsed.select(*documents.columns, *fields)


def decision_funnel(
    polls: DataFrame,
    records: Records,
    settings: OrderSettings = OrderSettings(),
    hours: MarketHours = MarketHours(),
) -> DataFrame:
    """Count the polls that passed each pre-trade check and all preceding checks, per account and date."""
    all_signals = records.signals.select(
        "signal_id", "underlying", "created_at", "emitted_at"
    )
    checked_polls = join_fresh_signal(
        _apply_pre_trade_checks(polls, records, settings, hours),
        all_signals,
        settings.max_signal_age,
        "fresh",
    )
    checks = {
        "polls": "true",
        "before_cutoff": "before_cutoff",
        "with_fresh": "fresh IS NOT NULL",
        "with_in_band": "pick IS NOT NULL",
        "mapped": "pick.security_id IS NOT NULL",
        "under_cap": "under_cap",
        "ordered": f"coalesce(position_state NOT IN ('{OPEN}', '{UNREADABLE}'), true)",
    }
    predicates = list(checks.values())
    counts = (
        F.count_if(F.expr(" AND ".join(predicates[: index + 1]))).alias(name)
        for index, name in enumerate(checks)
    )
    return checked_polls.groupBy("account_id", "trade_date").agg(*counts)


def decision_log(decisions: DataFrame) -> DataFrame:
    """Build numbered log lines per account and date: a start-of-day line followed by the skipped polls."""
    day_keys = ["account_id", "trade_date"]
    polls = decisions.filter(F.col("decision") != INCOMPLETE).withColumn(
        "trade_date", trade_date("polled_at")
    )
    messages = F.create_map(
        *(F.lit(text) for entry in SKIP_MESSAGES.items() for text in entry)
    )
    skip_entries = polls.filter(F.col("decision").isin(*SKIP_MESSAGES)).select(
        *day_keys, "polled_at", "poll_id", messages[F.col("decision")].alias("message")
    )
    # The start entry has a null poll id, so it sorts before a skip entry with the same timestamp.
    start_entries = polls.groupBy(*day_keys).agg(
        F.min("polled_at").alias("polled_at"), F.lit(DAY_STARTED).alias("message")
    )
    entries = skip_entries.unionByName(start_entries, allowMissingColumns=True)
    return running(
        entries, day_keys, ["polled_at", "poll_id"], {"line_no": count_agg()}
    ).select(
        *day_keys,
        F.col("line_no").cast("int"),
        F.concat(format_log_time("polled_at"), F.lit(" | "), "message").alias("line"),
    )
