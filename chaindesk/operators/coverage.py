"""Approximate distinct counts over the quote history, using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import MINUTE, period_index, trade_date
from chaindesk.schemas import CONTRACT_KEYS

# 2**14 registers: about 8 kB per sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_coverage(quotes: DataFrame) -> DataFrame:
    """Count quotes and build sketches of distinct contracts and contract-minutes per underlying and date."""
    contract_hash = F.xxhash64(*CONTRACT_KEYS)
    contract_minute_hash = F.xxhash64(contract_hash, period_index("created_at", MINUTE))
    return quotes.groupBy("underlying", trade_date("created_at")).agg(
        F.count("*").alias("quotes"),
        F.hll_sketch_agg(contract_hash, SKETCH_BITS).alias("contracts"),
        F.hll_sketch_agg(contract_minute_hash, SKETCH_BITS).alias("contract_minutes"),
    )


def coverage_report(summaries: DataFrame) -> DataFrame:
    """Merge the daily summaries into estimates per underlying and day, per underlying, per day and overall."""
    scope = F.expr(
        "array('underlying_day', 'underlying', 'day', 'all')[int(grouping_id())] AS scope"
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("contracts", "contract_minutes")
    )
    return (
        summaries.withColumn("trade_day", F.col("trade_date").cast("string"))
        .cube("underlying", "trade_day")
        .agg(scope, F.sum("quotes").alias("quotes"), *estimates)
        .fillna("*", ["underlying", "trade_day"])
        .select(
            "scope",
            "underlying",
            "trade_day",
            "quotes",
            "contracts",
            "contract_minutes",
        )
    )
