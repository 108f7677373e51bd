"""The broker's instrument list. Every load appends to it, so a name can appear many times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import descending_time_key
from chaindesk.functions.columns import all_not_null
from chaindesk.functions.contracts import contract_symbol, normalize_instrument_name
from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.schemas import CONTRACT_KEYS


def instrument_records(instruments: DataFrame) -> DataFrame:
    """Return the rows that have a name and security id, in the schema of the current instruments table."""
    return instruments.filter(all_not_null("display_name", "security_id")).select(
        normalize_instrument_name("display_name").alias("name"),
        "security_id",
        "recorded_at",
        F.col("recorded_at").alias("first_recorded_at"),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per name, ranking null timestamps last and breaking ties by the smallest id.

    The result can be unioned with more records and passed in again, in any order and any number of times.
    """
    sort_key = F.struct(
        F.isnull("recorded_at").alias("undated"),
        descending_time_key("recorded_at").alias("age"),
        "security_id",
        "recorded_at",
    )
    return (
        records.groupBy("name")
        .agg(
            F.min(sort_key).alias("newest"),
            F.min("first_recorded_at").alias("first_recorded_at"),
        )
        .select("name", "newest.security_id", "newest.recorded_at", "first_recorded_at")
    )


def resolve_instruments(contracts: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the ``symbol`` of each row's contract and its current ``security_id``, which is null if it is not listed."""
    current = get_latest_records(instrument_records(instruments)).select(
        "name", "security_id"
    )
    with_symbol = contracts.withColumn("symbol", contract_symbol())
    return with_symbol.join(
        prepare_for_skew_join(current),
        normalize_instrument_name("symbol") == F.col("name"),
        "left",
    ).drop("name")


def contract_instrument_map(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return every quoted contract with its security id and the number of distinct ids recorded for its symbol."""
    contracts = quotes.groupBy(*CONTRACT_KEYS).agg(F.count("*").alias("quotes"))
    id_counts = (
        instrument_records(instruments)
        .groupBy("name")
        .agg(F.count_distinct("security_id").alias("ids"))
    )
    return (
        resolve_instruments(contracts, instruments)
        .join(id_counts, normalize_instrument_name("symbol") == F.col("name"), "left")
        .selectExpr(
            *CONTRACT_KEYS,
            "symbol",
            "security_id",
            "coalesce(ids, 0) AS candidates",
            "quotes"
        )
    )
