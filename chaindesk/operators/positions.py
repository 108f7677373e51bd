"""Parse and summarize broker position lists: JSON arrays with one object per position an account held that day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import trade_date
from chaindesk.functions.columns import http_ok, all_not_null
from chaindesk.functions.json_text import (
    preserve_number_precision,
    number_sql,
    parse_objects,
    parse_verbatim,
    string_value,
)
from chaindesk.operators.ordered import collapse_runs, max_agg, min_agg, running
from chaindesk.sources.scratch import materialize

OPEN = "OPEN"
FLAT = "FLAT"
UNREADABLE = "UNREADABLE"
HTTP_ERROR = "HTTP_ERROR"

# Maps each position column to the broker's JSON field name.
POSITION_FIELDS = {
    "client_id": "clientId",
    "trading_symbol": "tradingSymbol",
    "security_id": "securityId",
    "position_type": "positionType",
}


def _is_open(position: Column) -> Column:
    """Treat a position as open unless it is explicitly ``closed``, so that an unknown status blocks new orders."""
    return ~F.lower(position["positionType"]).eqNullSafe("closed")


def _parse_positions_payload(fields: str) -> Column:
    """Parse the payload into a positions array: empty for a missing body or JSON null, and null if unparseable."""
    payload = F.col("payload")
    is_empty = payload.isNull() | payload.rlike(r"\A(?:[ \t\r\n]*null[ \t\r\n]*)?\z")
    return F.when(is_empty, F.array()).otherwise(parse_objects(payload, fields))


def parse_positions(position_lists: DataFrame) -> DataFrame:
    """Explode each successful, parseable response into one row per position."""
    positions = parse_verbatim("payload", POSITION_FIELDS.values())
    fields = (f"position.{field} AS {name}" for name, field in POSITION_FIELDS.items())
    return (
        position_lists.filter(http_ok())
        .select("*", F.posexplode(positions).alias("place", "position"))
        .selectExpr(
            "observation_id",
            "place + 1 AS position_no",
            "account_id",
            "observed_at",
            *fields,
        )
    )


def classify_position_lists(position_lists: DataFrame) -> DataFrame:
    """Return each list's ``state`` (OPEN, FLAT, UNREADABLE or HTTP_ERROR) and open position count."""
    count_expr = F.when(
        http_ok(),
        F.array_size(
            F.filter(_parse_positions_payload("positionType: string"), _is_open)
        ),
    )
    open_count = F.col("open_positions")
    state = (
        F.when(~http_ok(), HTTP_ERROR)
        .when(open_count > 0, OPEN)
        .when(open_count == 0, FLAT)
        .otherwise(UNREADABLE)
    )
    return position_lists.withColumn("open_positions", count_expr).select(
        "observation_id",
        "account_id",
        "observed_at",
        state.alias("state"),
        "open_positions",
    )


def position_episodes(position_lists: DataFrame) -> DataFrame:
    """Return one row per run of consecutive parseable lists in which an account had an open position in a security."""
    open_positions = F.filter(
        _parse_positions_payload("positionType: string, securityId: variant"), _is_open
    )
    security_ids = F.array_distinct(
        F.array_compact(
            F.transform(open_positions, lambda p: string_value(p["securityId"]))
        )
    )
    # Materialize to parse the payloads only once, since the next step reads its input twice.
    holdings = materialize(
        position_lists.filter(all_not_null("account_id", "observed_at") & http_ok())
        .withColumn("securities", security_ids)
        .groupBy("account_id", "observed_at")
        .agg(
            F.expr(
                "max_by(securities, if(securities IS NULL, NULL, observation_id)) AS securities"
            )
        )
        .filter("securities IS NOT NULL")
    )
    timeline = running(
        holdings,
        ["account_id"],
        ["observed_at"],
        {"next_at": min_agg("observed_at")},
        backward=True,
        exclusive=True,
    )
    observations = timeline.withColumn("security_id", F.explode("securities"))
    episode_aggs = {
        "opened_at": min_agg("observed_at"),
        "last": max_agg(F.struct("observed_at", "next_at")),
    }
    keys = ["account_id", "security_id"]
    episodes = collapse_runs(
        observations,
        keys,
        ["observed_at"],
        episode_aggs,
        starts_with="observed_at",
        ends_with="next_at",
    )
    return episodes.selectExpr(
        *keys,
        "opened_at",
        "last.observed_at AS last_open_at",
        "last.next_at AS closed_at",
        "times AS sightings",
    )


def closing_positions(position_lists: DataFrame) -> DataFrame:
    """Return the position count and realized profit from the latest parseable array per account and date."""
    position_profit_sql = (
        f"coalesce({number_sql('position.realizedProfit', 'decimal(37,2)')}, 0)"
    )
    total_profit_sql = f"aggregate(reported, CAST(0 AS decimal(38,2)), (sum, position) -> sum + {position_profit_sql})"
    summary_sql = f"struct(observed_at, observation_id, size(reported) AS positions, {total_profit_sql} AS realized_profit)"
    return (
        position_lists.filter(all_not_null("account_id", "observed_at") & http_ok())
        .withColumn("payload", preserve_number_precision("payload"))
        .withColumn("reported", parse_objects("payload", "realizedProfit: string"))
        .groupBy("account_id", trade_date("observed_at"))
        .agg(F.expr(f"max(if(reported IS NULL, NULL, {summary_sql})) AS closing"))
        .filter("closing IS NOT NULL")
        .select(
            "account_id", "trade_date", "closing.positions", "closing.realized_profit"
        )
    )
