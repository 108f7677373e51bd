"""The trade journal: building and auditing its request, response and trade books."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import interval, is_before, trade_date
from chaindesk.functions.columns import http_ok, all_not_null
from chaindesk.functions.json_text import parse_object, string_value
from chaindesk.operators.asof import asof_join
from chaindesk.operators.ordered import count_agg, running, total
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.settings import MarketHours, OrderSettings

# The route key of each book.
REQUEST, RESPONSE, TRADE = 1, 2, 3
BOOKS_BY_ROUTE_KEY = {REQUEST: "request", RESPONSE: "response", TRADE: "trade"}

ORDER_KEY = ("account_id", "signal_id")


def route_journal(entries: DataFrame) -> DataFrame:
    """Add the ``kind`` of book for each entry's route key. Entries with an unknown key are dropped."""
    kinds = F.create_map(
        *(F.lit(part) for book in BOOKS_BY_ROUTE_KEY.items() for part in book)
    )
    return entries.filter(F.col("route_key").isin(*BOOKS_BY_ROUTE_KEY)).withColumn(
        "kind", kinds[F.col("route_key")]
    )


def journal_events(sends: DataFrame) -> DataFrame:
    """Emit request and response entries for every send that received a response.

    A successful send also emits a trade entry containing the request payload.
    """
    stack_expr = f"stack(3, {REQUEST}, request_payload, {RESPONSE}, response_payload, {TRADE}, request_payload)"
    entries = sends.filter(all_not_null("http_status")).selectExpr(
        "send_id",
        *ORDER_KEY,
        "sent_at AS recorded_at",
        "http_status",
        f"{stack_expr} AS (route_key, payload)",
    )
    return route_journal(
        entries.filter((F.col("route_key") != TRADE) | http_ok())
    ).drop("http_status", "route_key")


def accepted_trades(entries: DataFrame) -> DataFrame:
    """Return the trade book entries with a non-null ``recorded_at``."""
    return entries.filter((F.col("route_key") == TRADE) & all_not_null("recorded_at"))


def trade_limit_audit(
    entries: DataFrame,
    order_settings: OrderSettings = OrderSettings(),
    hours: MarketHours = MarketHours(),
) -> DataFrame:
    """Number each account's trades per day, flag cap and cutoff violations, and link duplicates to the first trade."""
    order = ["recorded_at", "entry_id"]
    trades = (
        accepted_trades(entries)
        .filter(all_not_null("account_id"))
        .select(*ORDER_KEY, *order, trade_date("recorded_at"))
    )
    first_trades = trades.groupBy(*ORDER_KEY).agg(
        F.min(F.struct(*order))["entry_id"].alias("first_entry_id")
    )
    return (
        running(trades, ["account_id", "trade_date"], order, {"trade_no": count_agg()})
        .join(prepare_for_skew_join(first_trades), list(ORDER_KEY), "left")
        .select(
            "entry_id",
            "account_id",
            "recorded_at",
            F.col("trade_no").cast("int"),
            (F.col("trade_no") > order_settings.max_prior_trades + 1).alias("over_cap"),
            (~is_before("recorded_at", hours.entry_cutoff)).alias("past_cutoff"),
            F.nullif("first_entry_id", "entry_id").alias("repeat_of"),
        )
    )


def journal_reconciliation(entries: DataFrame) -> DataFrame:
    """Return one row per order attempt, which spans from one request to the next for the same account and signal."""
    route_key = F.col("route_key")
    is_accepted = (route_key == RESPONSE) & parse_object("payload", "orderId: string")[
        "orderId"
    ].isNotNull()
    events = (
        entries.filter(
            route_key.isin(*BOOKS_BY_ROUTE_KEY)
            & all_not_null(*ORDER_KEY, "recorded_at")
        )
        .groupBy(*ORDER_KEY, "recorded_at", "route_key")
        .agg(F.min_by(is_accepted, "entry_id").alias("accepts"))
    )
    request_count_agg = {"attempt_no": total((route_key == REQUEST).cast("int"))}
    verdict_expr = """CASE
        WHEN attempt_no = 0 THEN 'NO_REQUEST'
        WHEN responses = 0 THEN 'NO_RESPONSE'
        WHEN accepted THEN if(trades > 0, 'TRADED', 'TRADE_MISSING')
        ELSE if(trades > 0, 'TRADE_UNCONFIRMED', 'REFUSED')
    END AS verdict"""
    return (
        running(events, ORDER_KEY, ["recorded_at", "route_key"], request_count_agg)
        .groupBy(*ORDER_KEY, "attempt_no")
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.count_if(route_key == RESPONSE).alias("responses"),
            F.count_if(route_key == TRADE).alias("trades"),
            F.bool_or("accepts").alias("accepted"),
        )
        .selectExpr(
            *ORDER_KEY,
            "int(attempt_no) AS attempt_no",
            "started_at",
            "responses",
            "trades",
            verdict_expr,
        )
    )


def unanswered_requests(entries: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the requests with no response in ``entries`` for the same account and signal by their ``deadline``."""
    valid_entries = entries.filter(all_not_null(*ORDER_KEY, "recorded_at")).drop(
        "payload"
    )
    requests, responses = (
        valid_entries.filter(F.col("route_key") == key) for key in (REQUEST, RESPONSE)
    )
    matched = asof_join(
        requests,
        responses,
        ORDER_KEY,
        "recorded_at",
        "recorded_at",
        into="answer",
        within=timeout,
        forward=True,
    )
    deadline = F.col("recorded_at") + interval(timeout)
    return (
        matched.filter("answer IS NULL").drop("answer").withColumn("deadline", deadline)
    )


def broker_rejections(sends: DataFrame) -> DataFrame:
    """Count rejected or unanswered sends per date and reason, with their share of that date's sends."""
    status = F.col("http_status")
    failed = ~http_ok()
    code = F.nullif(F.upper(F.trim(string_value(F.col("error_code")))), F.lit(""))
    reason = F.when(status.isNull(), "NO_REPLY").when(
        failed, F.coalesce(code, F.format_string("HTTP_%d", status))
    )
    return (
        sends.filter(all_not_null("sent_at"))
        .withColumn(
            "error_code",
            F.when(
                failed,
                parse_object("response_payload", "errorCode: variant")["errorCode"],
            ),
        )
        .groupBy(trade_date("sent_at"), reason.alias("reason"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .withColumn(
            "share",
            F.col("failures")
            / F.sum("failures").over(Window.partitionBy("trade_date")),
        )
        .filter("reason IS NOT NULL")
    )
